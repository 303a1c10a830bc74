-- Subscriptions present per group and UTC clock hour.
WITH c AS (SELECT conn_id, min(ts) AS start, arg_min(path, ts) AS path FROM connection_events
           WHERE kind = 'connect' GROUP BY conn_id),
f AS (SELECT c.conn_id, c.path, c.start, min(CASE WHEN d.ts >= c.start THEN d.ts END) AS first_end
      FROM c LEFT JOIN connection_events d ON d.conn_id = c.conn_id AND d.kind = 'disconnect'
      GROUP BY c.conn_id, c.path, c.start),
s AS (SELECT CASE WHEN regexp_full_match(path, '/ws/[^/]+/')
                       AND regexp_full_match('chat_' || regexp_extract(path, '^/ws/([^/]+)/$', 1), '[A-Za-z0-9._-]{1,99}')
                  THEN 'chat_' || regexp_extract(path, '^/ws/([^/]+)/$', 1) END AS "group",
             timezone('UTC', start) AS s_utc,
             timezone('UTC', least(coalesce(first_end, start + INTERVAL 24 HOUR), start + INTERVAL 24 HOUR)) AS e_utc
      FROM f),
h AS (SELECT "group", s_utc, e_utc, unnest(range(date_trunc('hour', s_utc), e_utc + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour
      FROM s WHERE "group" IS NOT NULL)
SELECT "group", timezone('UTC', hour) AS hour, CAST(count(*) AS BIGINT) AS present
FROM h WHERE s_utc < hour + INTERVAL 1 HOUR AND e_utc > hour GROUP BY "group", hour
