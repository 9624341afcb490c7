-- Spend, active days and feed share per ad.
WITH all_rows AS (
  SELECT 'ya_ads' AS feed, * FROM ya_ads UNION ALL SELECT 'vk_ads' AS feed, * FROM vk_ads
), latest AS (
  SELECT feed, ad_id, campaign_name, utm_campaign FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, ad_id
      ORDER BY campaign_date DESC, campaign_name ASC NULLS LAST, utm_campaign ASC NULLS LAST) AS rn
    FROM all_rows) WHERE rn = 1
), totals AS (
  SELECT feed, ad_id, sum(daily_spent) AS total_spent, count(DISTINCT CAST(campaign_date AS DATE)) AS active_days,
         min(CAST(campaign_date AS DATE)) AS first_day, max(CAST(campaign_date AS DATE)) AS last_day
  FROM all_rows GROUP BY 1, 2
), feed_totals AS (
  SELECT feed, sum(daily_spent) AS t FROM all_rows GROUP BY 1
)
SELECT t.feed, t.ad_id, l.campaign_name, l.utm_campaign, CAST(t.total_spent AS BIGINT) AS total_spent,
       CAST(t.active_days AS BIGINT) AS active_days, t.first_day, t.last_day,
       CASE WHEN f.t <> 0 THEN CAST(t.total_spent AS DOUBLE) / CAST(f.t AS DOUBLE) END AS spend_share
FROM totals t JOIN latest l ON t.feed = l.feed AND t.ad_id = l.ad_id JOIN feed_totals f ON t.feed = f.feed
