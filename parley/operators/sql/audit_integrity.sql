-- Violations per constraint of the stored tables.
SELECT 'rooms_id_null' AS "check", CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM rooms
UNION ALL SELECT 'rooms_name_null', count(*) FILTER (WHERE name IS NULL) FROM rooms
UNION ALL SELECT 'rooms_slug_null', count(*) FILTER (WHERE slug IS NULL) FROM rooms
UNION ALL SELECT 'users_id_null', count(*) FILTER (WHERE id IS NULL) FROM users
UNION ALL SELECT 'users_username_null', count(*) FILTER (WHERE username IS NULL) FROM users
UNION ALL SELECT 'messages_id_null', count(*) FILTER (WHERE id IS NULL) FROM messages
UNION ALL SELECT 'messages_null', count(*) FILTER (WHERE room_id IS NULL OR user_id IS NULL OR content IS NULL OR date_added IS NULL) FROM messages
UNION ALL SELECT 'rooms_id_duplicate', count(*) FROM (SELECT id FROM rooms WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'rooms_slug_duplicate', count(*) FROM (SELECT slug FROM rooms WHERE slug IS NOT NULL GROUP BY slug HAVING count(*) > 1)
UNION ALL SELECT 'users_id_duplicate', count(*) FROM (SELECT id FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'users_username_duplicate', count(*) FROM (SELECT username FROM users WHERE username IS NOT NULL GROUP BY username HAVING count(*) > 1)
UNION ALL SELECT 'messages_id_duplicate', count(*) FROM (SELECT id FROM messages WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'messages_orphan_room', count(DISTINCT id) FROM messages WHERE room_id IS NOT NULL AND room_id NOT IN (SELECT id FROM rooms WHERE id IS NOT NULL)
UNION ALL SELECT 'messages_orphan_user', count(DISTINCT id) FROM messages WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
