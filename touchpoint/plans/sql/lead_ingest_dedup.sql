-- One row per lead; rows sharing a lead number are copies.
SELECT DISTINCT lead_id, visitor_id, amount, created_at, closing_reason, learning_format, status_id FROM leads
