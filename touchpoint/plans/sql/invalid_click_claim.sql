-- The share of crawlers (over 50 visits on some day) in each campaign-day's clicks, taken of its spend.
WITH ya AS (SELECT DISTINCT * FROM ya_ads), vk AS (SELECT DISTINCT * FROM vk_ads),
lines AS (
  SELECT *, 'ya_ads' AS feed FROM ya
  UNION ALL
  SELECT *, 'vk_ads' FROM vk
  WHERE NOT EXISTS (SELECT 1 FROM ya WHERE ya.ad_id = vk.ad_id AND CAST(ya.campaign_date AS DATE) = CAST(vk.campaign_date AS DATE))
),
spend AS (
  SELECT feed, CAST(campaign_date AS DATE) AS spend_day, utm_source, utm_medium, utm_campaign, CAST(coalesce(sum(daily_spent), 0) AS BIGINT) AS spent
  FROM lines GROUP BY ALL
),
crawlers AS (SELECT DISTINCT visitor_id FROM (SELECT visitor_id FROM sessions GROUP BY visitor_id, CAST(visit_date AS DATE) HAVING count(*) > 50)),
clicks AS (
  SELECT CAST(visit_date AS DATE) AS day, source, medium, campaign, count(*) AS clicks,
         count(*) FILTER (WHERE visitor_id IN (SELECT visitor_id FROM crawlers)) AS crawler_clicks
  FROM (SELECT DISTINCT * FROM sessions) GROUP BY ALL
)
SELECT feed, spend_day, utm_source, utm_medium, utm_campaign, clicks, crawler_clicks, spent,
       CAST(CAST((200 * CAST(spent AS HUGEINT) * crawler_clicks + clicks) // (2 * clicks) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(20, 2)) AS claim
FROM spend JOIN clicks ON day = spend_day AND source = utm_source AND medium = utm_medium AND campaign = utm_campaign
WHERE crawler_clicks > 0
