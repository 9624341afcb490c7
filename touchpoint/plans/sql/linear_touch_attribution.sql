-- Won leads split equally over paid touches in the 90 days before them.
WITH won AS (
  SELECT DISTINCT lead_id, visitor_id, created_at, amount FROM leads
  WHERE status_id = 142 AND visitor_id IS NOT NULL
), touches AS (
  SELECT w.lead_id, w.amount, w.created_at, s.visit_date, s.source, s.medium, s.campaign
  FROM won w
  JOIN (SELECT DISTINCT * FROM sessions) s
    ON s.visitor_id = w.visitor_id AND s.medium IS NOT NULL AND s.medium <> 'organic'
   AND s.visit_date <= w.created_at AND s.visit_date >= w.created_at - INTERVAL 90 DAY
)
SELECT source AS utm_source, medium AS utm_medium, campaign AS utm_campaign,
       sum(1.0 / k) AS credited_leads, sum(CAST(coalesce(amount, 0) AS DOUBLE) / k) AS credited_revenue
FROM (SELECT *, count(*) OVER (PARTITION BY lead_id) AS k FROM touches) GROUP BY 1, 2, 3
