-- Each feed summed per day and UTM key, then the set union of the two.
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
SELECT * FROM spend
