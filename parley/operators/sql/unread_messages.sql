-- Messages in each room that a user visited, after the latest visit.
WITH l AS (SELECT session_id, min(ts) AS start, arg_min(user_id, ts) AS user_id FROM auth_events WHERE kind = 'login' GROUP BY session_id),
s AS (SELECT l.session_id, l.user_id, l.start,
             least(coalesce(min(CASE WHEN o.ts >= l.start THEN o.ts END), l.start + INTERVAL 336 HOUR), l.start + INTERVAL 336 HOUR) AS "end"
      FROM l LEFT JOIN auth_events o ON o.session_id = l.session_id AND o.kind = 'logout' GROUP BY l.session_id, l.user_id, l.start),
k AS (SELECT slug, min(id) AS room_id FROM rooms GROUP BY slug HAVING count(*) = 1),
m AS (SELECT DISTINCT * FROM messages),
v AS (SELECT user_id, room_id, date_added AS ts FROM m
      UNION ALL
      SELECT s.user_id, k.room_id, r.ts FROM requests r JOIN s ON s.session_id = r.session_id AND s.start <= r.ts AND r.ts < s."end"
      JOIN k ON r.path = '/rooms/' || k.slug || '/' AND regexp_full_match(r.path, '/rooms/[A-Za-z0-9_-]+/')),
w AS (SELECT user_id, room_id, max(ts) AS last_seen FROM v
      WHERE user_id IN (SELECT id FROM users) AND room_id IN (SELECT id FROM rooms) GROUP BY user_id, room_id)
SELECT w.user_id, w.room_id, w.last_seen, count(m.id) AS unread
FROM w LEFT JOIN m ON m.room_id = w.room_id AND m.date_added > w.last_seen GROUP BY w.user_id, w.room_id, w.last_seen
