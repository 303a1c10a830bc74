-- Per user, the most login sessions live at one instant.
WITH l AS (SELECT session_id, min(ts) AS start, arg_min(user_id, ts) AS user_id FROM auth_events WHERE kind = 'login' GROUP BY session_id),
s AS (SELECT l.session_id, l.user_id, l.start,
             least(coalesce(min(CASE WHEN o.ts >= l.start THEN o.ts END), l.start + INTERVAL 336 HOUR), l.start + INTERVAL 336 HOUR) AS "end"
      FROM l LEFT JOIN auth_events o ON o.session_id = l.session_id AND o.kind = 'logout'
      GROUP BY l.session_id, l.user_id, l.start),
ev AS (SELECT user_id, start AS t, 1 AS d FROM s WHERE start < "end"
       UNION ALL SELECT user_id, "end" AS t, -1 AS d FROM s WHERE start < "end"),
run AS (SELECT user_id, sum(d) OVER (PARTITION BY user_id ORDER BY t, d ROWS UNBOUNDED PRECEDING) AS open FROM ev)
SELECT n.user_id, CAST(n.sessions AS BIGINT) AS sessions, CAST(coalesce(m.peak, 0) AS BIGINT) AS max_concurrent
FROM (SELECT user_id, count(*) AS sessions FROM s GROUP BY user_id) n
LEFT JOIN (SELECT user_id, max(open) AS peak FROM run GROUP BY user_id) m USING (user_id)
