WITH triples AS (
    SELECT DISTINCT s.snr_sm_id, c.jnr_sm_id, c.lead_id,
           coalesce(c.call_status = 'successful' AND c.call_reason = 'successful_conversion', false) AS conv
    FROM calls c JOIN assignments s ON c.lead_id = s.lead_id
)
SELECT snr_sm_id, jnr_sm_id, count(DISTINCT lead_id) AS called,
       count(DISTINCT CASE WHEN conv THEN lead_id END) AS converted
FROM triples GROUP BY snr_sm_id, jnr_sm_id
