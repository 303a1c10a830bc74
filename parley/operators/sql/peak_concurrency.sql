-- The most subscriptions open at once per group, and the first instant it was reached.
WITH c AS (SELECT conn_id, min(ts) AS start, arg_min(path, ts) AS path FROM connection_events
           WHERE kind = 'connect' GROUP BY conn_id),
f AS (SELECT c.conn_id, c.path, c.start, min(CASE WHEN d.ts >= c.start THEN d.ts END) AS first_end
      FROM c LEFT JOIN connection_events d ON d.conn_id = c.conn_id AND d.kind = 'disconnect'
      GROUP BY c.conn_id, c.path, c.start),
s AS (SELECT CASE WHEN regexp_full_match(path, '/ws/[^/]+/')
                       AND regexp_full_match('chat_' || regexp_extract(path, '^/ws/([^/]+)/$', 1), '[A-Za-z0-9._-]{1,99}')
                  THEN 'chat_' || regexp_extract(path, '^/ws/([^/]+)/$', 1) END AS "group",
             start, least(coalesce(first_end, start + INTERVAL 24 HOUR), start + INTERVAL 24 HOUR) AS "end" FROM f),
g AS (SELECT * FROM s WHERE "group" IS NOT NULL),
ev AS (SELECT "group", start AS t, 1 AS d FROM g WHERE start < "end"
       UNION ALL SELECT "group", "end" AS t, -1 AS d FROM g WHERE start < "end"),
run AS (SELECT "group", t, d, sum(d) OVER (PARTITION BY "group" ORDER BY t, d ROWS UNBOUNDED PRECEDING) AS open FROM ev),
best AS (SELECT "group", max(open) AS peak FROM run WHERE d = 1 GROUP BY "group"),
first_at AS (SELECT r."group", min(r.t) AS peak_at FROM run r JOIN best b ON b."group" = r."group" AND r.open = b.peak AND r.d = 1
             GROUP BY r."group")
SELECT n."group", CAST(n.subscriptions AS BIGINT) AS subscriptions, CAST(coalesce(b.peak, 0) AS BIGINT) AS peak,
       CASE WHEN coalesce(b.peak, 0) > 0 THEN a.peak_at END AS peak_at
FROM (SELECT "group", count(*) AS subscriptions FROM g GROUP BY "group") n
LEFT JOIN best b USING ("group") LEFT JOIN first_at a USING ("group")
