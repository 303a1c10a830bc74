-- Users who posted the same non-blank text at least three times in one room.
SELECT user_id, room_id, content, CAST(count(*) AS BIGINT) AS posts, min(date_added) AS first_at, max(date_added) AS last_at
FROM (SELECT DISTINCT * FROM messages) WHERE NOT regexp_full_match(content, '[\t\n\x{0B}\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
GROUP BY user_id, room_id, content HAVING count(*) >= 3
