-- Sockets whose connection log is incomplete, repeated, overlong or names an invalid group.
WITH per AS (
  SELECT conn_id,
         bool_or(kind = 'connect') AS has_connect, bool_or(kind = 'disconnect') AS has_disconnect,
         min(ts) FILTER (WHERE kind = 'connect') AS start,
         bool_or(NOT (regexp_full_match(path, '/ws/[^/]+/')
                      AND regexp_full_match('chat_' || regexp_extract(path, '^/ws/([^/]+)/$', 1), '[A-Za-z0-9._-]{1,99}'))) AS bad_group
  FROM connection_events GROUP BY conn_id),
ends AS (
  SELECT p.conn_id, min(e.ts) AS first_end
  FROM per p JOIN connection_events e ON e.conn_id = p.conn_id AND e.kind = 'disconnect' AND e.ts >= p.start
  GROUP BY p.conn_id),
rep AS (SELECT DISTINCT conn_id FROM connection_events GROUP BY conn_id, path, kind, ts HAVING count(*) > 1),
codes AS (
  SELECT p.conn_id, list_sort(list_filter([
           CASE WHEN NOT p.has_connect AND p.has_disconnect THEN 'no_connect' END,
           CASE WHEN p.has_connect AND e.first_end IS NULL THEN 'no_disconnect' END,
           CASE WHEN p.has_connect AND e.first_end > p.start + INTERVAL 24 HOUR THEN 'capped' END,
           CASE WHEN p.bad_group THEN 'bad_group' END,
           CASE WHEN r.conn_id IS NOT NULL THEN 'repeated' END], lambda x: x IS NOT NULL)) AS anomalies
  FROM per p LEFT JOIN ends e USING (conn_id) LEFT JOIN rep r USING (conn_id))
SELECT conn_id, anomalies FROM codes WHERE len(anomalies) > 0
