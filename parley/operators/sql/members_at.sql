-- Members of every group at 2026-03-15 12:00 UTC.
WITH c AS (SELECT conn_id, min(ts) AS start, arg_min(path, ts) AS path FROM connection_events
           WHERE kind = 'connect' GROUP BY conn_id),
f AS (SELECT c.conn_id, c.path, c.start,
             min(CASE WHEN d.ts >= c.start THEN d.ts END) AS first_end
      FROM c LEFT JOIN connection_events d ON d.conn_id = c.conn_id AND d.kind = 'disconnect'
      GROUP BY c.conn_id, c.path, c.start),
g AS (SELECT *, CASE WHEN regexp_full_match(path, '/ws/[^/]+/') THEN regexp_extract(path, '^/ws/([^/]+)/$', 1) END AS room_name FROM f),
s AS (SELECT conn_id,
       CASE WHEN room_name IS NOT NULL AND regexp_full_match('chat_' || room_name, '[A-Za-z0-9._-]{1,99}')
            THEN 'chat_' || room_name END AS "group",
       start, least(coalesce(first_end, start + INTERVAL 24 HOUR), start + INTERVAL 24 HOUR) AS "end" FROM g)
SELECT "group", conn_id, start, "end" FROM s
WHERE "group" IS NOT NULL AND start <= TIMESTAMPTZ '2026-03-15 12:00:00+00' AND TIMESTAMPTZ '2026-03-15 12:00:00+00' < "end"
