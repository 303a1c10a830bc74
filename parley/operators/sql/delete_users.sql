-- Messages left after deleting the users whose id is divisible by 5.
SELECT * FROM messages WHERE user_id NOT IN (SELECT id FROM users WHERE id % 5 = 0)
