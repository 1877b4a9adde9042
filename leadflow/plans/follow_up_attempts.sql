WITH attempts AS (
    SELECT jnr_sm_id, count(*) AS n FROM calls
    WHERE jnr_sm_id IS NOT NULL AND call_status = 'successful'
      AND lead_stage IN ('lead', 'awareness', 'consideration')
    GROUP BY jnr_sm_id
),
pairs AS (SELECT DISTINCT snr_sm_id, jnr_sm_id FROM assignments)
SELECT p.snr_sm_id, CAST(sum(a.n) AS BIGINT) AS follow_up_attempts_for_conversion
FROM pairs p JOIN attempts a ON p.jnr_sm_id = a.jnr_sm_id
GROUP BY p.snr_sm_id
