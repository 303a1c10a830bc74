-- Route and room slug of each page request.
SELECT request_id,
       CASE WHEN regexp_full_match(path, '/rooms/[A-Za-z0-9_-]+/') THEN 'room'
            WHEN path = '/' THEN 'frontpage' WHEN path = '/signup/' THEN 'signup'
            WHEN path = '/login/' THEN 'login' WHEN path = '/logout/' THEN 'logout'
            WHEN path = '/rooms/' THEN 'rooms' WHEN starts_with(path, '/admin/') THEN 'admin'
            ELSE 'unmatched' END AS route,
       CASE WHEN regexp_full_match(path, '/rooms/[A-Za-z0-9_-]+/') THEN regexp_extract(path, '^/rooms/([A-Za-z0-9_-]+)/$', 1) END AS slug
FROM requests
