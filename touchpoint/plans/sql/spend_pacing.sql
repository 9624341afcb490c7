-- Cumulative share of each campaign's spend by day, both feeds added.
WITH combined AS (
  SELECT CAST(campaign_date AS DATE) AS campaign_date, utm_source, utm_medium, utm_campaign, sum(daily_spent) AS c
  FROM (SELECT campaign_date, utm_source, utm_medium, utm_campaign, daily_spent FROM ya_ads
        UNION ALL SELECT campaign_date, utm_source, utm_medium, utm_campaign, daily_spent FROM vk_ads)
  GROUP BY 1, 2, 3, 4
), kept AS (
  SELECT *, sum(c) OVER (PARTITION BY utm_source, utm_medium, utm_campaign) AS t
  FROM combined WHERE utm_campaign IS NOT NULL AND c IS NOT NULL
)
SELECT campaign_date, utm_source, utm_medium, utm_campaign, CAST(c AS BIGINT) AS day_cost,
       CAST(sum(c) OVER w AS BIGINT) AS cum_cost, CAST(sum(c) OVER w AS DOUBLE) / CAST(t AS DOUBLE) AS cum_share
FROM kept WHERE t > 0
WINDOW w AS (PARTITION BY utm_source, utm_medium, utm_campaign ORDER BY campaign_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
