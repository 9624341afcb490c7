-- First-visit cohorts with leads within 14 days and wins within 30.
WITH firsts AS (SELECT visitor_id, min(visit_date) AS fv FROM sessions GROUP BY 1),
per_visitor AS (
  SELECT f.visitor_id, f.fv,
         max(CASE WHEN l.created_at >= f.fv AND l.created_at < f.fv + INTERVAL 14 DAY THEN 1 ELSE 0 END) AS lead,
         max(CASE WHEN l.created_at >= f.fv AND l.created_at < f.fv + INTERVAL 30 DAY AND l.status_id = 142 THEN 1 ELSE 0 END) AS won
  FROM firsts f LEFT JOIN leads l ON l.visitor_id = f.visitor_id GROUP BY 1, 2
)
SELECT CAST(fv AS DATE) AS cohort_day, count(*) AS visitors, CAST(sum(lead) AS BIGINT) AS lead_14d,
       CAST(sum(won) AS BIGINT) AS won_30d
FROM per_visitor GROUP BY 1
