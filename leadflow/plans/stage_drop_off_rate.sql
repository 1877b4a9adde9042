SELECT lead_stage,
       CAST(100 * count(CASE WHEN call_status = 'unsuccessful' AND lead_id IS NOT NULL THEN 1 END)
            // nullif(count(DISTINCT lead_id), 0) AS BIGINT) AS drop_off_rate
FROM calls GROUP BY lead_stage
ORDER BY drop_off_rate DESC NULLS LAST
