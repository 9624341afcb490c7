-- Prior distinct visits, paid ones and hours since the first, per lead.
WITH dl AS (SELECT DISTINCT lead_id, visitor_id, created_at FROM leads WHERE visitor_id IS NOT NULL)
SELECT l.lead_id, l.visitor_id, count(s.visitor_id) AS visits,
       count(s.visitor_id) FILTER (WHERE s.medium IS NOT NULL AND s.medium <> 'organic') AS paid_visits,
       min(s.visit_date) AS first_visit,
       CAST(date_diff('microsecond', min(s.visit_date), l.created_at) AS DOUBLE) / 3600000000.0 AS hours_since_first_visit
FROM dl l LEFT JOIN (SELECT DISTINCT * FROM sessions) s ON s.visitor_id = l.visitor_id AND s.visit_date <= l.created_at
GROUP BY l.lead_id, l.visitor_id, l.created_at
