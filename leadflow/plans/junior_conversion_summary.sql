SELECT jnr_sm_id, count(DISTINCT lead_id) AS leads_called,
       count(DISTINCT CASE WHEN call_status = 'successful' AND call_reason = 'successful_conversion' THEN lead_id END) AS leads_converted,
       CAST(100 * count(DISTINCT CASE WHEN call_status = 'successful' AND call_reason = 'successful_conversion' THEN lead_id END)
            // nullif(count(DISTINCT lead_id), 0) AS BIGINT) AS conversion_pct
FROM calls WHERE jnr_sm_id IS NOT NULL
GROUP BY jnr_sm_id
