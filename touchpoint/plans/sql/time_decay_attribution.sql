-- Won leads credited with weights halving every seven days before the lead.
WITH won AS (
  SELECT DISTINCT lead_id, visitor_id, created_at, amount FROM leads
  WHERE status_id = 142 AND visitor_id IS NOT NULL
), touches AS (
  SELECT w.lead_id, w.amount, w.created_at, s.visit_date, s.source, s.medium, s.campaign
  FROM won w
  JOIN (SELECT DISTINCT * FROM sessions) s
    ON s.visitor_id = w.visitor_id AND s.medium IS NOT NULL AND s.medium <> 'organic'
   AND s.visit_date <= w.created_at AND s.visit_date >= w.created_at - INTERVAL 90 DAY
), raw AS (
  SELECT *, pow(2.0, -(date_diff('microsecond', visit_date, created_at) / 86400000000.0) / 7.0) AS rw FROM touches
), weighted AS (
  SELECT *, rw / sum(rw) OVER (PARTITION BY lead_id) AS w FROM raw
)
SELECT source AS utm_source, medium AS utm_medium, campaign AS utm_campaign,
       sum(w) AS credited_leads, sum(w * CAST(coalesce(amount, 0) AS DOUBLE)) AS credited_revenue
FROM weighted GROUP BY 1, 2, 3
