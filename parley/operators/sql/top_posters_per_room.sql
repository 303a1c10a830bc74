-- Three most active users per room.
WITH c AS (SELECT room_id, user_id, CAST(count(*) AS BIGINT) AS messages
           FROM (SELECT DISTINCT * FROM messages) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY messages DESC, user_id) AS rank FROM c)
SELECT room_id, CAST(rank AS BIGINT) AS rank, user_id, messages FROM r WHERE rank <= 3
