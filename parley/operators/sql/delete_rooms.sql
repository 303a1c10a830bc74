-- Messages left after deleting the rooms whose id is divisible by 5.
SELECT * FROM messages WHERE room_id NOT IN (SELECT id FROM rooms WHERE id % 5 = 0)
