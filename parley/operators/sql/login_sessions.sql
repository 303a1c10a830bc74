-- One session interval per login, capped at 14 days.
WITH l AS (SELECT session_id, min(ts) AS start, arg_min(user_id, ts) AS user_id FROM auth_events
           WHERE kind = 'login' GROUP BY session_id)
SELECT l.session_id, l.user_id, l.start,
       least(coalesce(min(CASE WHEN o.ts >= l.start THEN o.ts END), l.start + INTERVAL 336 HOUR), l.start + INTERVAL 336 HOUR) AS "end"
FROM l LEFT JOIN auth_events o ON o.session_id = l.session_id AND o.kind = 'logout'
GROUP BY l.session_id, l.user_id, l.start
