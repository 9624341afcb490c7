-- Each campaign-day's spend over its distinct visitors, joined row by row; the rest on a row without visitor.
WITH ya AS (SELECT DISTINCT * FROM ya_ads), vk AS (SELECT DISTINCT * FROM vk_ads),
lines AS (
  SELECT * FROM ya
  UNION ALL
  SELECT * FROM vk
  WHERE NOT EXISTS (SELECT 1 FROM ya WHERE ya.ad_id = vk.ad_id AND CAST(ya.campaign_date AS DATE) = CAST(vk.campaign_date AS DATE))
),
spend AS (
  SELECT CAST(campaign_date AS DATE) AS day, utm_source, utm_medium, utm_campaign, coalesce(sum(daily_spent), 0) AS spent
  FROM lines GROUP BY ALL
),
clicks AS (SELECT DISTINCT visitor_id, CAST(visit_date AS DATE) AS day, source, medium, campaign FROM sessions),
matched AS (
  SELECT c.visitor_id, s.day, s.utm_source, s.utm_medium, s.utm_campaign, s.spent / count(*) OVER (PARTITION BY s.day, s.utm_source, s.utm_medium, s.utm_campaign) AS share
  FROM spend s JOIN clicks c ON c.day = s.day AND c.source = s.utm_source AND c.medium = s.utm_medium AND c.campaign = s.utm_campaign
),
won AS (SELECT DISTINCT lead_id, visitor_id, amount FROM leads WHERE status_id = 142)
SELECT v.visitor_id,
  CAST(coalesce((SELECT sum(share) FROM matched m WHERE m.visitor_id = v.visitor_id), 0) AS DOUBLE) AS ad_cost,
  (SELECT count(*) FROM won w WHERE w.visitor_id = v.visitor_id) AS won_leads,
  CAST(coalesce((SELECT sum(amount) FROM won w WHERE w.visitor_id = v.visitor_id), 0) AS BIGINT) AS won_revenue
FROM (SELECT DISTINCT visitor_id FROM sessions) v
UNION ALL
SELECT NULL, CAST(coalesce(sum(spent), 0) AS DOUBLE), 0, 0 FROM spend s
WHERE NOT EXISTS (SELECT 1 FROM clicks c WHERE c.day = s.day AND c.source = s.utm_source AND c.medium = s.utm_medium AND c.campaign = s.utm_campaign)
