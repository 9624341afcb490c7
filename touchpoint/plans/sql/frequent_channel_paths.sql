-- Paths used by at least 0.1% of visitors with a path.
WITH first_won AS (
  SELECT visitor_id, min(created_at) AS won_at FROM leads
  WHERE status_id = 142 AND visitor_id IS NOT NULL GROUP BY 1
), path_visits AS (
  SELECT s.*, fw.won_at FROM (SELECT DISTINCT * FROM sessions) s LEFT JOIN first_won fw ON fw.visitor_id = s.visitor_id
  WHERE fw.won_at IS NULL OR s.visit_date <= fw.won_at
), ordered AS (
  SELECT visitor_id, coalesce(source, '(none)') AS src, won_at IS NOT NULL AS conv,
         lag(coalesce(source, '(none)')) OVER w AS prev, row_number() OVER w AS rn
  FROM path_visits
  WINDOW w AS (PARTITION BY visitor_id ORDER BY visit_date, source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST)
), paths AS (
  SELECT visitor_id, string_agg(src, ' > ' ORDER BY rn) AS path, bool_or(conv) AS converted
  FROM ordered WHERE prev IS NULL OR prev <> src GROUP BY 1
), counts AS (SELECT path, count(*) AS visitors FROM paths GROUP BY 1)
SELECT path, visitors FROM counts WHERE visitors >= 0.001 * (SELECT count(*) FROM paths)
