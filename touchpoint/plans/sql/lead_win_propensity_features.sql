-- Each lead paired with all its visitor's earlier visits.
WITH dl AS (SELECT DISTINCT lead_id, visitor_id, created_at FROM leads),
visits AS (
  SELECT *, CASE WHEN path = '' THEN '/' ELSE path END AS page
  FROM (SELECT DISTINCT *, regexp_replace(regexp_replace(landing_page, '(?s)[?#].*$', ''), '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*', '') AS path FROM sessions)
),
pairs AS (
  SELECT l.lead_id, l.created_at, v.*,
         row_number() OVER (PARTITION BY l.lead_id ORDER BY visit_date, source NULLS LAST, medium NULLS LAST, campaign NULLS LAST) AS from_first,
         row_number() OVER (PARTITION BY l.lead_id ORDER BY visit_date DESC, source NULLS LAST, medium NULLS LAST, campaign NULLS LAST) AS from_last
  FROM dl l JOIN visits v ON v.visitor_id = l.visitor_id AND v.visit_date <= l.created_at
),
per_lead AS (
  SELECT lead_id, count(*) AS visits, count(*) FILTER (WHERE medium <> 'organic') AS paid_visits,
         count(DISTINCT CAST(visit_date AS DATE)) AS active_days, count(DISTINCT source) AS sources,
         count(DISTINCT campaign) AS campaigns, count(DISTINCT page) AS pages,
         max(source) FILTER (WHERE from_first = 1) AS first_source, max(source) FILTER (WHERE from_last = 1) AS last_source,
         max(medium) FILTER (WHERE from_last = 1) AS last_medium, max(campaign) FILTER (WHERE from_last = 1) AS last_campaign,
         epoch_us(max(created_at) - min(visit_date)) // 1000000 AS since_first, epoch_us(max(created_at) - max(visit_date)) // 1000000 AS since_last
  FROM pairs GROUP BY lead_id
)
SELECT l.lead_id, coalesce(visits, 0) AS visits, coalesce(paid_visits, 0) AS paid_visits, coalesce(active_days, 0) AS active_days,
       coalesce(sources, 0) AS sources, coalesce(campaigns, 0) AS campaigns, coalesce(pages, 0) AS pages,
       first_source, last_source, last_medium, last_campaign, since_first AS seconds_since_first, since_last AS seconds_since_last,
       (SELECT count(*) FROM dl o WHERE o.visitor_id = l.visitor_id AND o.created_at < l.created_at) AS earlier_leads
FROM dl l LEFT JOIN per_lead p ON p.lead_id = l.lead_id
