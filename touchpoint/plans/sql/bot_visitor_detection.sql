-- Cookies with more than 50 visits on some day.
WITH daily AS (
  SELECT visitor_id, CAST(visit_date AS DATE) AS d, count(*) AS n, count(*) FILTER (WHERE medium IS NOT NULL AND medium <> 'organic') AS paid
  FROM sessions GROUP BY 1, 2
)
SELECT visitor_id, max(n) AS peak_day_visits, CAST(sum(n) AS BIGINT) AS total_visits, count(*) AS active_days,
       CAST(sum(paid) AS DOUBLE) / CAST(sum(n) AS DOUBLE) AS paid_share
FROM daily GROUP BY 1 HAVING max(n) > 50
