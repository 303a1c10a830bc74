-- Distinct messages of known users with the username.
SELECT DISTINCT m.id, m.room_id, m.user_id, u.username, m.content, m.date_added
FROM messages m JOIN users u ON u.id = m.user_id
