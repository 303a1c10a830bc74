-- Login sessions per day that reached the room list, then a room, then a post.
WITH l AS (SELECT session_id, min(ts) AS start, arg_min(user_id, ts) AS user_id FROM auth_events WHERE kind = 'login' GROUP BY session_id),
s AS (SELECT l.session_id, l.user_id, l.start,
             least(coalesce(min(CASE WHEN o.ts >= l.start THEN o.ts END), l.start + INTERVAL 336 HOUR), l.start + INTERVAL 336 HOUR) AS "end"
      FROM l LEFT JOIN auth_events o ON o.session_id = l.session_id AND o.kind = 'logout' GROUP BY l.session_id, l.user_id, l.start),
a AS (SELECT s.session_id, min(r.ts) AS saw FROM s JOIN requests r ON r.session_id = s.session_id AND r.path = '/rooms/'
      AND r.ts >= s.start AND r.ts < s."end" GROUP BY s.session_id),
b AS (SELECT s.session_id, min(r.ts) AS opened FROM s JOIN a ON a.session_id = s.session_id
      JOIN requests r ON r.session_id = s.session_id AND regexp_full_match(r.path, '/rooms/[A-Za-z0-9_-]+/') AND r.ts >= a.saw AND r.ts < s."end"
      GROUP BY s.session_id),
c AS (SELECT DISTINCT s.session_id FROM s JOIN b ON b.session_id = s.session_id
      JOIN messages m ON m.user_id = s.user_id AND m.date_added >= b.opened AND m.date_added < s."end")
SELECT CAST(timezone('UTC', s.start) AS DATE) AS day, count(*) AS sessions, count(a.session_id) AS saw_rooms,
       count(b.session_id) AS opened_room, count(c.session_id) AS posted
FROM s LEFT JOIN a ON a.session_id = s.session_id LEFT JOIN b ON b.session_id = s.session_id LEFT JOIN c ON c.session_id = s.session_id
GROUP BY 1
