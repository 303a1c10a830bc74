-- Room name and broadcast group of every distinct socket path.
WITH p AS (SELECT path FROM connection_events UNION SELECT path FROM frames),
g AS (SELECT path, CASE WHEN regexp_full_match(path, '/ws/[^/]+/') THEN regexp_extract(path, '^/ws/([^/]+)/$', 1) END AS room_name FROM p)
SELECT path, room_name,
       CASE WHEN room_name IS NOT NULL AND regexp_full_match('chat_' || room_name, '[A-Za-z0-9._-]{1,99}')
            THEN 'chat_' || room_name END AS "group"
FROM g
