-- Visitors that two campaigns share, by joining the campaigns' audiences with each other.
WITH tagged AS (
  SELECT visitor_id,
         nullif(lower(regexp_replace(source, '^[\t\n\x{0B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS source,
         nullif(lower(regexp_replace(medium, '^[\t\n\x{0B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS medium,
         nullif(lower(regexp_replace(campaign, '^[\t\n\x{0B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS campaign
  FROM sessions
), audience AS (
  SELECT DISTINCT visitor_id, source, medium, campaign FROM tagged
  WHERE source IS NOT NULL AND medium <> 'organic' AND campaign IS NOT NULL
), sizes AS (
  SELECT source, medium, campaign, count(*) AS visitors FROM audience GROUP BY ALL
), common AS (
  SELECT a.source AS source_a, a.medium AS medium_a, a.campaign AS campaign_a,
         b.source AS source_b, b.medium AS medium_b, b.campaign AS campaign_b, count(*) AS common_visitors
  FROM audience a JOIN audience b ON a.visitor_id = b.visitor_id
   AND (a.source, a.medium, a.campaign) < (b.source, b.medium, b.campaign)
  GROUP BY ALL
)
SELECT c.* EXCLUDE (common_visitors), a.visitors AS visitors_a, b.visitors AS visitors_b, common_visitors,
       common_visitors / least(a.visitors, b.visitors) AS overlap
FROM common c
JOIN sizes a ON a.source = source_a AND a.medium = medium_a AND a.campaign = campaign_a
JOIN sizes b ON b.source = source_b AND b.medium = medium_b AND b.campaign = campaign_b
