-- Per day, distinct visitors and those seen on an earlier day.
WITH days AS (SELECT DISTINCT visitor_id, CAST(visit_date AS DATE) AS d FROM sessions),
firsts AS (SELECT visitor_id, min(d) AS fd FROM days GROUP BY 1)
SELECT d AS visit_day, count(days.visitor_id) AS visitors, count(days.visitor_id) FILTER (WHERE fd < d) AS returning,
       CAST(count(days.visitor_id) FILTER (WHERE fd < d) AS DOUBLE) / CAST(count(days.visitor_id) AS DOUBLE) AS returning_share
FROM days JOIN firsts ON days.visitor_id = firsts.visitor_id GROUP BY 1
