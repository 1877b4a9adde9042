WITH latest AS (SELECT lead_id, max(assigned_date) AS assigned_date FROM assignments WHERE lead_id IS NOT NULL GROUP BY lead_id),
owners AS (SELECT DISTINCT lead_id, snr_sm_id FROM assignments JOIN latest USING (lead_id, assigned_date)),
pairs AS (
    SELECT lead_id, jnr_sm_id, bool_or(coalesce(call_status = 'successful' AND call_reason = 'successful_conversion', false)) AS converted
    FROM calls GROUP BY lead_id, jnr_sm_id
)
SELECT snr_sm_id, jnr_sm_id, count(*) AS called, count(*) FILTER (converted) AS converted
FROM pairs JOIN owners USING (lead_id) GROUP BY snr_sm_id, jnr_sm_id
