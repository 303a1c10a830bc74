-- Access decision of each page request against live login sessions.
WITH l AS (SELECT session_id, min(ts) AS start FROM auth_events WHERE kind = 'login' GROUP BY session_id),
s AS (SELECT l.session_id, l.start,
             least(coalesce(min(CASE WHEN o.ts >= l.start THEN o.ts END), l.start + INTERVAL 336 HOUR), l.start + INTERVAL 336 HOUR) AS "end"
      FROM l LEFT JOIN auth_events o ON o.session_id = l.session_id AND o.kind = 'logout'
      GROUP BY l.session_id, l.start),
c AS (SELECT request_id, session_id, ts,
       CASE WHEN regexp_full_match(path, '/rooms/[A-Za-z0-9_-]+/') THEN 'room'
            WHEN path = '/' THEN 'frontpage' WHEN path = '/signup/' THEN 'signup'
            WHEN path = '/login/' THEN 'login' WHEN path = '/logout/' THEN 'logout'
            WHEN path = '/rooms/' THEN 'rooms' WHEN starts_with(path, '/admin/') THEN 'admin'
            ELSE 'unmatched' END AS route,
       CASE WHEN regexp_full_match(path, '/rooms/[A-Za-z0-9_-]+/') THEN regexp_extract(path, '^/rooms/([A-Za-z0-9_-]+)/$', 1) END AS slug
      FROM requests)
SELECT request_id, route, slug,
       CASE WHEN route IN ('frontpage', 'signup', 'login', 'logout') THEN 'public'
            WHEN route IN ('rooms', 'room') THEN
                 CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.session_id = c.session_id AND s.start <= c.ts AND c.ts < s."end")
                      THEN 'allowed' ELSE 'login_redirect' END END AS access
FROM c
