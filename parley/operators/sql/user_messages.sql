-- Every message of user 1 with its room's slug.
SELECT DISTINCT m.id, m.room_id, r.slug, m.content, m.date_added
FROM messages m LEFT JOIN rooms r ON r.id = m.room_id WHERE m.user_id = 1
