-- Messages with the lowest room id of their slug and the lowest user id of their username.
WITH r AS (SELECT id, min(id) OVER (PARTITION BY slug) AS kept FROM rooms WHERE slug IS NOT NULL),
     u AS (SELECT id, min(id) OVER (PARTITION BY username) AS kept FROM users WHERE username IS NOT NULL),
     m AS (SELECT DISTINCT * FROM messages)
SELECT m.id, coalesce(r.kept, m.room_id) AS room_id, coalesce(u.kept, m.user_id) AS user_id, m.content, m.date_added,
       coalesce(r.kept <> m.room_id, false) OR coalesce(u.kept <> m.user_id, false) AS moved
FROM m LEFT JOIN r ON r.id = m.room_id LEFT JOIN u ON u.id = m.user_id
