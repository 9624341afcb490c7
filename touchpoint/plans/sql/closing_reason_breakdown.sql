-- Leads and amounts per normalized closing reason and status.
SELECT nullif(lower(trim(regexp_replace(nfc_normalize(closing_reason), '[\t\n\x{0B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))), '') AS reason,
       status_id, count(lead_id) AS leads, CAST(sum(amount) AS BIGINT) AS amount_total
FROM (SELECT DISTINCT * FROM leads) GROUP BY 1, 2
