-- Each distinct socket room name looked up against room slugs.
WITH k AS (SELECT DISTINCT regexp_extract(path, '^/ws/([^/]+)/$', 1) AS key FROM connection_events
           WHERE regexp_full_match(path, '/ws/[^/]+/')),
m AS (SELECT k.key, count(r.id) AS matches, min(r.id) AS id FROM k LEFT JOIN rooms r ON r.slug = k.key GROUP BY k.key)
SELECT key, CASE WHEN matches = 1 THEN 'found' WHEN matches = 0 THEN 'not_found' ELSE 'ambiguous' END AS status,
       CAST(matches AS BIGINT) AS matches, CASE WHEN matches = 1 THEN id END AS room_id
FROM m
