-- Won leads credited 40% first touch, 40% last, 20% over the middle.
WITH won AS (
  SELECT DISTINCT lead_id, visitor_id, created_at, amount FROM leads
  WHERE status_id = 142 AND visitor_id IS NOT NULL
), touches AS (
  SELECT w.lead_id, w.amount, w.created_at, s.visit_date, s.source, s.medium, s.campaign
  FROM won w
  JOIN (SELECT DISTINCT * FROM sessions) s
    ON s.visitor_id = w.visitor_id AND s.medium IS NOT NULL AND s.medium <> 'organic'
   AND s.visit_date <= w.created_at AND s.visit_date >= w.created_at - INTERVAL 90 DAY
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY lead_id) AS k,
         row_number() OVER (PARTITION BY lead_id ORDER BY visit_date, source ASC NULLS LAST,
                            medium ASC NULLS LAST, campaign ASC NULLS LAST) AS pos
  FROM touches
), weighted AS (
  SELECT *, CASE WHEN k = 1 THEN 1.0 WHEN k = 2 THEN 0.5 WHEN pos = 1 OR pos = k THEN 0.4
                 ELSE 0.2 / (k - 2) END AS w
  FROM ranked
)
SELECT source AS utm_source, medium AS utm_medium, campaign AS utm_campaign,
       sum(w) AS credited_leads, sum(w * CAST(coalesce(amount, 0) AS DOUBLE)) AS credited_revenue
FROM weighted GROUP BY 1, 2, 3
