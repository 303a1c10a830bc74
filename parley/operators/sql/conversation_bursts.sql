-- Bursts of each room's messages separated by more than 30 minutes.
WITH m AS (SELECT DISTINCT id, room_id, user_id, date_added FROM messages),
p AS (SELECT *, lag(date_added) OVER (PARTITION BY room_id ORDER BY date_added, id) AS prev FROM m),
b AS (SELECT *, sum(CASE WHEN prev IS NULL OR date_added > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY room_id ORDER BY date_added, id ROWS UNBOUNDED PRECEDING) AS burst FROM p)
SELECT room_id, CAST(burst AS BIGINT) AS burst, min(date_added) AS start_at, max(date_added) AS end_at,
       CAST(count(*) AS BIGINT) AS messages, CAST(count(DISTINCT user_id) AS BIGINT) AS authors
FROM b GROUP BY room_id, burst
