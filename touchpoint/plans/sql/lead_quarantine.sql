-- Lead rows that cannot be attributed or valued, each with the first failing reason.
SELECT * FROM (
  SELECT visitor_id, lead_id, amount, created_at, closing_reason, learning_format, status_id,
         CASE WHEN visitor_id IS NULL THEN 'no_visitor'
              WHEN amount IS NULL THEN 'no_amount'
              WHEN lead_id IS NULL OR NOT regexp_full_match(lead_id, '[0-9]+') THEN 'bad_lead_id'
         END AS reason
  FROM leads
) WHERE reason IS NOT NULL
