-- Stripped name and slug of each room change with its sorted error codes.
WITH c AS (SELECT change_id,
                  regexp_replace(coalesce(name, ''), '^[\t\n\x{0B}\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS name,
                  regexp_replace(coalesce(slug, ''), '^[\t\n\x{0B}\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS slug
           FROM room_changes)
SELECT change_id, name, slug, list_sort(list_filter([
         CASE WHEN name = '' THEN 'name_required' END,
         CASE WHEN length(name) > 255 THEN 'name_too_long' END,
         CASE WHEN slug = '' THEN 'slug_required' END,
         CASE WHEN slug <> '' AND NOT regexp_full_match(slug, '[A-Za-z0-9_-]*') THEN 'slug_invalid' END,
         CASE WHEN slug <> '' AND length(slug) > 50 THEN 'slug_too_long' END], lambda x: x IS NOT NULL)) AS errors
FROM c
