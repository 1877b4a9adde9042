SELECT jnr_sm_id, count(DISTINCT snr_sm_id) AS senior_count FROM assignments
WHERE jnr_sm_id IS NOT NULL
GROUP BY jnr_sm_id HAVING count(DISTINCT snr_sm_id) >= 2
