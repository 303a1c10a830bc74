-- Oldest 25 messages of every room by (date_added, id), known authors only.
WITH m AS (SELECT DISTINCT id, room_id, user_id, content, date_added FROM messages
           WHERE user_id IN (SELECT id FROM users)),
r AS (SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY date_added, id) AS pos FROM m)
SELECT r.room_id, rooms.slug, CAST(r.pos AS BIGINT) AS pos, r.id AS message_id, users.username, r.content, r.date_added
FROM r JOIN rooms ON rooms.id = r.room_id JOIN users ON users.id = r.user_id
WHERE r.pos <= 25
