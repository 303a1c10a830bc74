-- Every distinct message of room 1.
SELECT DISTINCT id, room_id, user_id, content, date_added FROM messages WHERE room_id = 1
