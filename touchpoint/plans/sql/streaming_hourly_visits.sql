-- Visits and distinct visitors per hour, source and medium over every row.
SELECT date_trunc('hour', visit_date) AS window_start, source, medium, count(*) AS visits,
       count(DISTINCT visitor_id) AS visitors
FROM sessions GROUP BY 1, 2, 3
