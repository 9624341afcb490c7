-- Each day's funnel, attributed anew from the rows known at the end of every age.
WITH paid AS (
  SELECT DISTINCT visitor_id, visit_date, CAST(visit_date AS DATE) AS day FROM sessions WHERE medium <> 'organic'
), grid AS (
  SELECT DISTINCT day, CAST(age AS INTEGER) AS age FROM paid, unnest([0, 1, 3, 7, 14, 28]) AS ages(age)
  WHERE day + CAST(age AS INTEGER) <= (SELECT max(CAST(visit_date AS DATE)) FROM sessions)
), credited AS (
  SELECT g.day, g.age, p.visitor_id, max(p.visit_date) AS visited
  FROM grid g JOIN paid p ON p.day BETWEEN g.day AND g.day + g.age
  GROUP BY g.day, g.age, p.visitor_id
  HAVING max(p.day) = g.day AND min(p.day) = g.day
), with_lead AS (
  SELECT c.*, l.lead_id, l.created_at, l.amount, l.closing_reason, l.status_id
  FROM credited c LEFT JOIN leads l
    ON l.visitor_id = c.visitor_id AND CAST(l.created_at AS DATE) BETWEEN c.day AND c.day + c.age
  QUALIFY row_number() OVER (
    PARTITION BY c.day, c.age, c.visitor_id
    ORDER BY l.created_at NULLS LAST, l.lead_id NULLS LAST, l.amount NULLS LAST, l.closing_reason NULLS LAST, l.status_id NULLS LAST) = 1
)
SELECT g.day AS visit_day, g.age, count(w.visitor_id) AS visitors_count,
       count(w.lead_id) FILTER (w.visited <= w.created_at) AS leads_count,
       count(w.closing_reason) FILTER (w.status_id = 142) AS purchases_count,
       CAST(sum(w.amount) AS BIGINT) AS revenue
FROM grid g LEFT JOIN with_lead w ON w.day = g.day AND w.age = g.age
GROUP BY g.day, g.age
