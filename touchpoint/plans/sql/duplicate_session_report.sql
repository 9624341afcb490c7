-- Total, distinct and repeated visit rows per day.
WITH t AS (SELECT CAST(visit_date AS DATE) AS d, count(*) AS n FROM sessions GROUP BY 1),
u AS (SELECT CAST(visit_date AS DATE) AS d, count(*) AS n FROM (SELECT DISTINCT * FROM sessions) GROUP BY 1)
SELECT t.d AS visit_day, t.n AS total_rows, u.n AS distinct_rows, t.n - u.n AS repeated_rows
FROM t JOIN u ON t.d = u.d
