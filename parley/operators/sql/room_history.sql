-- The lobby's oldest 25 messages, when exactly one room has that slug.
WITH room AS (SELECT min(id) AS id FROM rooms WHERE slug = 'lobby' HAVING count(*) = 1),
m AS (SELECT DISTINCT id, room_id, user_id, content, date_added FROM messages WHERE room_id IN (SELECT id FROM room)),
r AS (SELECT *, row_number() OVER (ORDER BY date_added, id) AS pos FROM m)
SELECT CAST(pos AS BIGINT) AS pos, id AS message_id, user_id, content, date_added FROM r WHERE pos <= 25
