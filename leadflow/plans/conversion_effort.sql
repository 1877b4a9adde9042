WITH firsts AS (
    SELECT lead_id, min(call_done_date) AS first_conversion_date
    FROM calls
    WHERE call_status = 'successful' AND call_reason = 'successful_conversion'
      AND lead_id IS NOT NULL AND call_done_date IS NOT NULL
    GROUP BY lead_id
)
SELECT f.lead_id, f.first_conversion_date,
       count(DISTINCT c.call_id) AS calls_before,
       count(DISTINCT CASE WHEN c.call_status = 'successful' THEN c.call_id END) AS successful_calls_before,
       count(DISTINCT c.call_done_date) AS call_days_before
FROM firsts f
LEFT JOIN calls c ON c.lead_id = f.lead_id AND c.call_done_date < f.first_conversion_date
GROUP BY f.lead_id, f.first_conversion_date
