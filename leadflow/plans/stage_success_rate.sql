SELECT lead_stage,
       CAST(100 * count(DISTINCT CASE WHEN call_status = 'successful' THEN lead_id END)
            // nullif(count(DISTINCT lead_id), 0) AS BIGINT) AS success_rate
FROM calls GROUP BY lead_stage
