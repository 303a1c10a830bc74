-- One line per room with message and author counts and the last message time.
SELECT r.id AS room_id, r.name, r.slug, CAST(count(m.id) AS BIGINT) AS messages,
       CAST(count(DISTINCT m.user_id) AS BIGINT) AS authors, max(m.date_added) AS last_at
FROM rooms r LEFT JOIN (SELECT DISTINCT * FROM messages) m ON m.room_id = r.id
GROUP BY r.id, r.name, r.slug
