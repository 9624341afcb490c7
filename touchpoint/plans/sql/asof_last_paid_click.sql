-- Each lead with the latest paid visit at or before it within 90 days.
WITH dl AS (SELECT DISTINCT lead_id, visitor_id, created_at, amount, status_id FROM leads),
paid AS (SELECT DISTINCT visitor_id, visit_date, source, medium, campaign FROM sessions WHERE medium IS NOT NULL AND medium <> 'organic'),
candidates AS (
  SELECT l.*, p.visit_date, p.source, p.medium, p.campaign,
         row_number() OVER (PARTITION BY l.lead_id ORDER BY p.visit_date DESC NULLS LAST,
           p.source ASC NULLS LAST, p.medium ASC NULLS LAST, p.campaign ASC NULLS LAST) AS rn
  FROM dl l LEFT JOIN paid p
    ON p.visitor_id = l.visitor_id AND p.visit_date <= l.created_at AND p.visit_date >= l.created_at - INTERVAL 90 DAY
)
SELECT lead_id, visitor_id, created_at, amount, status_id, visit_date,
       source AS utm_source, medium AS utm_medium, campaign AS utm_campaign
FROM candidates WHERE rn = 1
