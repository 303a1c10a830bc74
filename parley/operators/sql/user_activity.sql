-- Per author: messages, rooms, empty messages, first and last times.
SELECT user_id, CAST(count(*) AS BIGINT) AS messages, CAST(count(DISTINCT room_id) AS BIGINT) AS rooms,
       CAST(count(*) FILTER (WHERE content = '') AS BIGINT) AS empty, min(date_added) AS first_at, max(date_added) AS last_at
FROM (SELECT DISTINCT * FROM messages) GROUP BY user_id
