SELECT snr_sm_id, jnr_sm_id, count(*) AS assignment_rows, count(DISTINCT lead_id) AS leads
FROM assignments GROUP BY snr_sm_id, jnr_sm_id
