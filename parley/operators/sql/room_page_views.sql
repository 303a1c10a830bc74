-- Per requested room slug: views, allowed views, distinct allowed sessions, and whether one room has the slug.
WITH l AS (SELECT session_id, min(ts) AS start FROM auth_events WHERE kind = 'login' GROUP BY session_id),
s AS (SELECT l.session_id, l.start,
             least(coalesce(min(CASE WHEN o.ts >= l.start THEN o.ts END), l.start + INTERVAL 336 HOUR), l.start + INTERVAL 336 HOUR) AS "end"
      FROM l LEFT JOIN auth_events o ON o.session_id = l.session_id AND o.kind = 'logout'
      GROUP BY l.session_id, l.start),
c AS (SELECT request_id, session_id, ts, regexp_extract(path, '^/rooms/([A-Za-z0-9_-]+)/$', 1) AS slug
      FROM requests WHERE regexp_full_match(path, '/rooms/[A-Za-z0-9_-]+/')),
g AS (SELECT c.*, EXISTS (SELECT 1 FROM s WHERE s.session_id = c.session_id AND s.start <= c.ts AND c.ts < s."end") AS allowed
      FROM c)
SELECT slug, CAST(count(*) AS BIGINT) AS views, CAST(count(*) FILTER (WHERE allowed) AS BIGINT) AS allowed,
       CAST(count(DISTINCT CASE WHEN allowed THEN session_id END) AS BIGINT) AS sessions,
       coalesce((SELECT count(*) FROM rooms r WHERE r.slug = g.slug) = 1, false) AS known
FROM g GROUP BY slug
