-- Each distinct message, kept or set aside as an orphan of its room or user.
SELECT m.*, (m.room_id IN (SELECT id FROM rooms) AND m.user_id IN (SELECT id FROM users)) AS kept,
       CASE WHEN m.room_id NOT IN (SELECT id FROM rooms) THEN 'orphan_room'
            WHEN m.user_id NOT IN (SELECT id FROM users) THEN 'orphan_user' END AS problem
FROM (SELECT DISTINCT * FROM messages) m
