-- Days and keys in both feeds with both totals.
WITH ya AS (
  SELECT CAST(campaign_date AS DATE) AS campaign_date, utm_source, utm_medium, utm_campaign,
         CAST(sum(daily_spent) AS BIGINT) AS total_cost
  FROM ya_ads GROUP BY 1, 2, 3, 4
), vk AS (
  SELECT CAST(campaign_date AS DATE) AS campaign_date, utm_source, utm_medium, utm_campaign,
         CAST(sum(daily_spent) AS BIGINT) AS total_cost
  FROM vk_ads GROUP BY 1, 2, 3, 4
), spend AS (
  SELECT * FROM ya UNION SELECT * FROM vk
)
SELECT ya.campaign_date, ya.utm_source, ya.utm_medium, ya.utm_campaign, ya.total_cost AS ya_total,
       vk.total_cost AS vk_total, coalesce(ya.total_cost = vk.total_cost, false) AS same_total
FROM ya JOIN vk
  ON ya.campaign_date = vk.campaign_date AND ya.utm_source = vk.utm_source
 AND ya.utm_medium = vk.utm_medium AND ya.utm_campaign = vk.utm_campaign
