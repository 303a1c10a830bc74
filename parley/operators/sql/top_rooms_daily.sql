-- Ten busiest rooms per UTC day.
WITH c AS (SELECT CAST(timezone('UTC', date_added) AS DATE) AS day, room_id, CAST(count(*) AS BIGINT) AS messages
           FROM (SELECT DISTINCT * FROM messages) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY messages DESC, room_id) AS rank FROM c)
SELECT day, CAST(rank AS BIGINT) AS rank, room_id, messages FROM r WHERE rank <= 10
