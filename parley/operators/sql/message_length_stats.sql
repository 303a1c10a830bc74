-- Message sizes per room in code points, with blank (empty or white-space-only) messages.
SELECT room_id, CAST(count(*) AS BIGINT) AS messages, CAST(sum(length(content)) AS BIGINT) AS total_chars,
       CAST(max(length(content)) AS BIGINT) AS max_chars, sum(length(content)) / count(*) AS mean_chars,
       CAST(count(*) FILTER (WHERE regexp_full_match(content, '[\t\n\x{0B}\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS BIGINT) AS blank
FROM (SELECT DISTINCT * FROM messages) GROUP BY room_id
