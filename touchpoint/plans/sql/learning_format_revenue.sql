-- Leads, wins, won revenue and win rate per learning format.
SELECT learning_format, count(lead_id) AS leads, count(lead_id) FILTER (WHERE status_id = 142) AS won_leads,
       CAST(sum(amount) FILTER (WHERE status_id = 142) AS BIGINT) AS won_revenue,
       CAST(count(lead_id) FILTER (WHERE status_id = 142) AS DOUBLE) / CAST(count(lead_id) AS DOUBLE) AS win_rate
FROM (SELECT DISTINCT * FROM leads) GROUP BY 1
