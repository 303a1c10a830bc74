-- All distinct messages numbered by (date_added, id).
SELECT CAST(row_number() OVER (ORDER BY date_added, id) AS BIGINT) AS pos, *
FROM (SELECT DISTINCT id, room_id, user_id, content, date_added FROM messages)
