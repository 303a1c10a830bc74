-- Rooms without messages.
SELECT id AS room_id, name, slug FROM rooms WHERE id NOT IN (SELECT room_id FROM messages)
