SELECT jnr_sm_id, lead_stage,
       count(DISTINCT call_id) AS calls,
       count(DISTINCT CASE WHEN call_status = 'successful' THEN call_id END) AS successful_calls,
       CAST(count(DISTINCT CASE WHEN call_status = 'successful' THEN call_id END) * 100
            // nullif(count(DISTINCT call_id), 0) AS BIGINT) AS success_pct
FROM calls
WHERE jnr_sm_id IS NOT NULL
GROUP BY jnr_sm_id, lead_stage
