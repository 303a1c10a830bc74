-- Fresh ids above the highest user id, in request order.
SELECT request_id, (SELECT max(id) FROM users) + CAST(row_number() OVER (ORDER BY request_id) AS BIGINT) AS id
FROM (SELECT DISTINCT request_id FROM signups)
