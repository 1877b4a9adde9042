WITH c AS (
    SELECT DISTINCT call_id, lead_id, jnr_sm_id, lead_stage, call_status, call_reason, call_done_date FROM calls
),
a AS (
    SELECT c.call_id, a.cycle, a.snr_sm_id, a.jnr_sm_id, row_number() OVER (
        PARTITION BY c.call_id
        ORDER BY a.assigned_date DESC, a.cycle NULLS LAST, a.snr_sm_id NULLS LAST, a.jnr_sm_id NULLS LAST) AS nth
    FROM c JOIN assignments a ON a.lead_id = c.lead_id AND a.assigned_date <= c.call_done_date
),
l AS (
    SELECT c.call_id, l.age, l.current_city, l.lead_gen_source, row_number() OVER (
        PARTITION BY c.call_id
        ORDER BY l.updated_at DESC, l.age NULLS LAST, l.current_city NULLS LAST, l.lead_gen_source NULLS LAST) AS nth
    FROM c JOIN leads l ON l.lead_id = c.lead_id AND CAST(l.updated_at AS DATE) <= c.call_done_date
)
SELECT c.*, a.cycle, a.snr_sm_id, a.jnr_sm_id AS assigned_jnr_sm_id, l.age, l.current_city, l.lead_gen_source
FROM c
LEFT JOIN a ON a.call_id = c.call_id AND a.nth = 1
LEFT JOIN l ON l.call_id = c.call_id AND l.nth = 1
