-- Messages and last message time per (user, room).
SELECT user_id, room_id, CAST(count(*) AS BIGINT) AS messages, max(date_added) AS last_at
FROM (SELECT DISTINCT * FROM messages) GROUP BY 1, 2
