-- Messages and authors per room, UTC weekday (1 = Monday) and UTC hour of day.
SELECT room_id, CAST(isodow(timezone('UTC', date_added)) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', date_added)) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS messages, CAST(count(DISTINCT user_id) AS BIGINT) AS authors
FROM (SELECT DISTINCT * FROM messages) GROUP BY 1, 2, 3
