-- Distinct leads whose visitor never appears in sessions.
SELECT DISTINCT lead_id, visitor_id, created_at, amount, status_id FROM leads l
WHERE visitor_id IS NULL OR NOT EXISTS (SELECT 1 FROM sessions s WHERE s.visitor_id = l.visitor_id)
