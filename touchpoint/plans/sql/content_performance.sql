-- Paid visits, visitors and visitors with a later lead per creative.
SELECT source, campaign, content, count(*) AS visits, count(DISTINCT visitor_id) AS visitors,
       count(DISTINCT visitor_id) FILTER (WHERE EXISTS (
         SELECT 1 FROM leads l WHERE l.visitor_id = p.visitor_id AND l.created_at >= p.visit_date)) AS visitors_with_lead
FROM sessions p WHERE medium IS NOT NULL AND medium <> 'organic' GROUP BY 1, 2, 3
