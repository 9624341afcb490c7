-- Periods of credit: one visit per instant, a running number of tag changes, then one row per number.
WITH ranked AS (
  SELECT visitor_id, visit_date, source, medium, campaign,
         row_number() OVER (PARTITION BY visitor_id, visit_date ORDER BY source NULLS LAST, medium NULLS LAST, campaign NULLS LAST) AS pick
  FROM sessions WHERE medium <> 'organic'
),
changes AS (
  SELECT visitor_id, visit_date, source, medium, campaign,
         row_number() OVER v - row_number() OVER (PARTITION BY visitor_id, source, medium, campaign ORDER BY visit_date) AS run
  FROM ranked WHERE pick = 1
  WINDOW v AS (PARTITION BY visitor_id ORDER BY visit_date)
),
runs AS (
  SELECT visitor_id, min(visit_date) AS valid_from, source, medium, campaign, count(*) AS touches
  FROM changes GROUP BY visitor_id, run, source, medium, campaign
)
SELECT visitor_id, valid_from, lead(valid_from) OVER (PARTITION BY visitor_id ORDER BY valid_from) AS valid_to,
       source AS utm_source, medium AS utm_medium, campaign AS utm_campaign, touches
FROM runs
