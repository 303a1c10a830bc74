-- Messages beyond the 25 a history page shows, per room.
WITH m AS (SELECT DISTINCT id, room_id, user_id, date_added FROM messages
           WHERE user_id IN (SELECT id FROM users) AND room_id IN (SELECT id FROM rooms)),
r AS (SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY date_added, id) AS pos FROM m)
SELECT room_id, CAST(count(*) AS BIGINT) AS total, CAST(least(count(*), 25) AS BIGINT) AS shown,
       CAST(greatest(count(*) - 25, 0) AS BIGINT) AS hidden, max(CASE WHEN pos = 26 THEN date_added END) AS first_hidden_at
FROM r GROUP BY room_id
