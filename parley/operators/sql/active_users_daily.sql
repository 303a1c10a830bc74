-- Daily messages, distinct posters and distinct rooms.
SELECT CAST(timezone('UTC', date_added) AS DATE) AS day, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users, CAST(count(DISTINCT room_id) AS BIGINT) AS active_rooms
FROM (SELECT DISTINCT * FROM messages) GROUP BY 1
