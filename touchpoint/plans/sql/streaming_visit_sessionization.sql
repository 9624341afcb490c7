-- Browsing sessions of distinct visit rows, split where the gap exceeds 30 minutes.
WITH visits AS (
  SELECT DISTINCT * FROM sessions
), marked AS (
  SELECT *, CASE WHEN lag(visit_date) OVER w IS NULL OR visit_date - lag(visit_date) OVER w > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS starts
  FROM visits
  WINDOW w AS (PARTITION BY visitor_id ORDER BY visit_date)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY visitor_id ORDER BY visit_date, starts DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM marked
)
SELECT visitor_id, min(visit_date) AS session_start, max(visit_date) AS session_end, count(*) AS visits,
       first(source ORDER BY visit_date, source ASC NULLS LAST, medium ASC NULLS LAST) AS entry_source,
       first(medium ORDER BY visit_date, source ASC NULLS LAST, medium ASC NULLS LAST) AS entry_medium
FROM numbered GROUP BY visitor_id, session_no
