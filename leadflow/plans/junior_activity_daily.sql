SELECT jnr_sm_id, call_done_date, count(DISTINCT call_id) AS calls,
       count(DISTINCT CASE WHEN call_status = 'successful' THEN call_id END) AS successful_calls,
       count(DISTINCT lead_id) AS leads_called
FROM calls GROUP BY jnr_sm_id, call_done_date
