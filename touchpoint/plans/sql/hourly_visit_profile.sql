-- Visits per ISO weekday and hour, paid versus other.
SELECT CAST(isodow(visit_date) AS INTEGER) AS weekday, CAST(hour(visit_date) AS INTEGER) AS hour,
       count(*) FILTER (WHERE medium IS NOT NULL AND medium <> 'organic') AS paid_visits, count(*) FILTER (WHERE NOT (medium IS NOT NULL AND medium <> 'organic') OR medium IS NULL) AS other_visits
FROM sessions GROUP BY 1, 2
