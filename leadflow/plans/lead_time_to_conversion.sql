WITH dates AS (
    SELECT lead_id,
           min(CASE WHEN call_reason = 'lead_introduction' THEN call_done_date END) AS start_date,
           min(CASE WHEN call_reason = 'successful_conversion' THEN call_done_date END) AS first_conversion_date
    FROM calls WHERE call_status = 'successful' AND lead_id IS NOT NULL
    GROUP BY lead_id
)
SELECT lead_id, start_date, first_conversion_date,
       CAST(datediff('day', start_date, first_conversion_date) AS INTEGER) AS days_to_conversion
FROM dates WHERE start_date IS NOT NULL AND first_conversion_date IS NOT NULL
