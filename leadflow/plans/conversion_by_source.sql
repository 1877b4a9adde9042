WITH converted AS (
    SELECT DISTINCT lead_id FROM calls WHERE call_status = 'successful' AND call_reason = 'successful_conversion' AND lead_id IS NOT NULL
)
SELECT l.lead_gen_source, count(DISTINCT l.lead_id) AS total_leads,
       count(DISTINCT c.lead_id) AS converted_leads
FROM leads l LEFT JOIN converted c ON l.lead_id = c.lead_id
GROUP BY l.lead_gen_source
