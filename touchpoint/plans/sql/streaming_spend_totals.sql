-- Spend, spend days, first and last day per UTM key over both feeds.
WITH all_rows AS (
  SELECT utm_source, utm_medium, utm_campaign, campaign_date, daily_spent FROM ya_ads
  UNION ALL
  SELECT utm_source, utm_medium, utm_campaign, campaign_date, daily_spent FROM vk_ads
)
SELECT utm_source, utm_medium, utm_campaign, CAST(sum(daily_spent) AS BIGINT) AS total_spent,
       count(DISTINCT CAST(campaign_date AS DATE)) AS spend_days,
       min(CAST(campaign_date AS DATE)) AS first_day, max(CAST(campaign_date AS DATE)) AS last_day
FROM all_rows GROUP BY 1, 2, 3
