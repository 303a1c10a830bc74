-- Per room and UTC day: messages, authors, empty messages, first and last times.
SELECT room_id, CAST(timezone('UTC', date_added) AS DATE) AS day, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(DISTINCT user_id) AS BIGINT) AS authors, CAST(count(*) FILTER (WHERE content = '') AS BIGINT) AS empty,
       min(date_added) AS first_at, max(date_added) AS last_at
FROM (SELECT DISTINCT * FROM messages) GROUP BY 1, 2
