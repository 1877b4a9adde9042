SELECT call_reason, count(DISTINCT call_id) AS calls,
       count(DISTINCT CASE WHEN call_status = 'successful' THEN call_id END) AS successful_calls,
       CAST(100 * count(DISTINCT CASE WHEN call_status = 'successful' THEN call_id END)
            // nullif(count(DISTINCT call_id), 0) AS BIGINT) AS success_pct
FROM calls GROUP BY call_reason
