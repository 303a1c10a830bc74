-- Requests, room views and rooms visited per live login session.
WITH l AS (SELECT session_id, min(ts) AS start, arg_min(user_id, ts) AS user_id FROM auth_events WHERE kind = 'login' GROUP BY session_id),
s AS (SELECT l.session_id, l.user_id, l.start,
             least(coalesce(min(CASE WHEN o.ts >= l.start THEN o.ts END), l.start + INTERVAL 336 HOUR), l.start + INTERVAL 336 HOUR) AS "end"
      FROM l LEFT JOIN auth_events o ON o.session_id = l.session_id AND o.kind = 'logout'
      GROUP BY l.session_id, l.user_id, l.start),
r AS (SELECT s.session_id, s.user_id, q.request_id, q.ts,
             CASE WHEN regexp_full_match(q.path, '/rooms/[A-Za-z0-9_-]+/') THEN regexp_extract(q.path, '^/rooms/([A-Za-z0-9_-]+)/$', 1) END AS slug
      FROM s LEFT JOIN requests q ON q.session_id = s.session_id AND s.start <= q.ts AND q.ts < s."end")
SELECT session_id, user_id, CAST(count(request_id) AS BIGINT) AS requests, CAST(count(slug) AS BIGINT) AS room_views,
       CAST(count(DISTINCT slug) AS BIGINT) AS rooms_visited, max(ts) AS last_request
FROM r GROUP BY session_id, user_id
