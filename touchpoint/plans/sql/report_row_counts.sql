-- Rows of the six reports. Names in braces stand for the four raw tables.
WITH paid AS (
  SELECT visitor_id, CAST(visit_date AS DATE) AS day, source, medium, campaign,
         row_number() OVER (PARTITION BY visitor_id
           ORDER BY visit_date DESC, source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST) AS place
  FROM {sessions} WHERE medium <> 'organic'
),
keys AS (SELECT day, source, medium, campaign, count(*) AS visitors FROM paid WHERE place = 1 GROUP BY day, source, medium, campaign),
spend AS (
  SELECT CAST(campaign_date AS DATE) AS day, utm_source, utm_medium, utm_campaign, sum(daily_spent) AS cost
  FROM {ya_ads} GROUP BY CAST(campaign_date AS DATE), utm_source, utm_medium, utm_campaign
  UNION
  SELECT CAST(campaign_date AS DATE), utm_source, utm_medium, utm_campaign, sum(daily_spent)
  FROM {vk_ads} GROUP BY CAST(campaign_date AS DATE), utm_source, utm_medium, utm_campaign
),
mart AS (
  SELECT k.source, s.day IS NOT NULL AS funded
  FROM keys k LEFT JOIN spend s ON s.day = k.day AND s.utm_source = k.source AND s.utm_medium = k.medium AND s.utm_campaign = k.campaign
)
SELECT 'last_paid_click_mart' AS report, CAST(coalesce(sum(visitors), 0) AS BIGINT) AS row_count FROM keys
UNION ALL SELECT 'campaign_spend_mart', count(*) FROM mart
UNION ALL SELECT 'top_campaign_days', least(15, count(*)) FROM mart
UNION ALL SELECT 'source_conversion_report', count(*) FROM (SELECT DISTINCT source FROM keys) AS sources
UNION ALL SELECT 'source_unit_economics', count(*) FROM (SELECT DISTINCT source FROM mart WHERE funded) AS sources
UNION ALL SELECT 'won_lead_lag_p90', 1
