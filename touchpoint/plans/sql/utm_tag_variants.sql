-- Tags with several raw spellings across visits and both feeds.
WITH tags AS (
  SELECT 'source' AS field, source AS raw FROM sessions
  UNION ALL SELECT 'medium', medium FROM sessions
  UNION ALL SELECT 'campaign', campaign FROM sessions
  UNION ALL SELECT 'source', utm_source FROM ya_ads
  UNION ALL SELECT 'medium', utm_medium FROM ya_ads
  UNION ALL SELECT 'campaign', utm_campaign FROM ya_ads
  UNION ALL SELECT 'source', utm_source FROM vk_ads
  UNION ALL SELECT 'medium', utm_medium FROM vk_ads
  UNION ALL SELECT 'campaign', utm_campaign FROM vk_ads
), per_spelling AS (
  SELECT field, raw, count(*) AS n FROM tags WHERE raw IS NOT NULL GROUP BY 1, 2
)
SELECT field, lower(regexp_replace(raw, '^[\t\n\x{0B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS canonical, count(*) AS variants,
       list_sort(list(raw)) AS spellings, CAST(sum(n) AS BIGINT) AS rows
FROM per_spelling GROUP BY 1, 2 HAVING count(*) >= 2
