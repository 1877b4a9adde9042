WITH converted AS (
    SELECT DISTINCT lead_id FROM calls WHERE call_status = 'successful' AND call_reason = 'successful_conversion' AND lead_id IS NOT NULL
)
SELECT a.cycle, a.snr_sm_id, count(DISTINCT a.lead_id) AS leads_assigned,
       count(DISTINCT c.lead_id) AS leads_converted
FROM assignments a LEFT JOIN converted c ON a.lead_id = c.lead_id
GROUP BY a.cycle, a.snr_sm_id
