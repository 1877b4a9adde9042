WITH rows AS (
    SELECT DISTINCT lead_id, cycle, snr_sm_id, jnr_sm_id, assigned_date FROM assignments
)
SELECT r.lead_id, r.cycle, r.snr_sm_id, r.jnr_sm_id, r.assigned_date AS valid_from,
       (SELECT min(x.assigned_date) FROM assignments x
        WHERE x.lead_id = r.lead_id AND x.assigned_date > r.assigned_date) AS valid_to
FROM rows r
