-- Frame ids held by more than one row, and whether the copies are identical.
SELECT frame_id, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (conn_id, path, payload, received_at)) = 1 AS identical,
       arg_min(conn_id, received_at) AS conn_id, min(received_at) AS received_at
FROM frames GROUP BY frame_id HAVING count(*) > 1
