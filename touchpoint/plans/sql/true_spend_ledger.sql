-- Spend per ad and day, taken from vk_ads only where ya_ads has nothing for that ad and day.
WITH ya AS (SELECT DISTINCT * FROM ya_ads), vk AS (SELECT DISTINCT * FROM vk_ads),
rows AS (
  SELECT *, 'ya_ads' AS feed FROM ya
  UNION ALL
  SELECT *, 'vk_ads' FROM vk
  WHERE NOT EXISTS (SELECT 1 FROM ya WHERE ya.ad_id = vk.ad_id AND CAST(ya.campaign_date AS DATE) = CAST(vk.campaign_date AS DATE))
)
SELECT ad_id, CAST(campaign_date AS DATE) AS spend_day, utm_source, utm_medium, utm_campaign, feed, CAST(sum(daily_spent) AS BIGINT) AS daily_spent
FROM rows GROUP BY ALL
