-- Both feeds' rows summed together per day and UTM key.
WITH rows AS (
  SELECT campaign_date, utm_source, utm_medium, utm_campaign, daily_spent FROM ya_ads
  UNION ALL
  SELECT campaign_date, utm_source, utm_medium, utm_campaign, daily_spent FROM vk_ads
)
SELECT CAST(campaign_date AS DATE) AS campaign_date, utm_source, utm_medium, utm_campaign,
       CAST(sum(daily_spent) AS BIGINT) AS total_cost
FROM rows GROUP BY 1, 2, 3, 4
