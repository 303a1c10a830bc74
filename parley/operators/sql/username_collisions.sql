-- Users whose lower-cased names collide.
WITH f AS (SELECT id, username, lower(username) AS folded FROM users),
g AS (SELECT folded, count(*) AS n FROM f GROUP BY folded HAVING count(*) > 1)
SELECT f.id AS user_id, f.username, f.folded, CAST(g.n AS BIGINT) AS group_size FROM f JOIN g USING (folded)
