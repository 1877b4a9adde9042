WITH first_conv AS (
    SELECT lead_id, min(call_done_date) AS d FROM calls
    WHERE call_status = 'successful' AND call_reason = 'successful_conversion' AND lead_id IS NOT NULL AND call_done_date IS NOT NULL
    GROUP BY lead_id
)
SELECT CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS converted_leads
FROM first_conv GROUP BY 1
