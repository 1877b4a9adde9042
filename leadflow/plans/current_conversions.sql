WITH latest AS (
    SELECT lead_id, call_done_date, lead_stage, call_reason,
           row_number() OVER (
               PARTITION BY lead_id
               ORDER BY call_done_date DESC NULLS LAST, CASE call_reason WHEN 'successful_conversion' THEN 1 WHEN 'interested_for_conversion' THEN 2 WHEN 'followup_for_conversion' THEN 3 WHEN 'followup_for_consideration' THEN 4 WHEN 'post_demo_followup' THEN 5 WHEN 'demo_not_attended' THEN 6 WHEN 'demo_schedule' THEN 7 WHEN 'lead_introduction' THEN 8 ELSE 0 END,
                        lead_stage ASC NULLS LAST, call_reason ASC NULLS LAST) AS rn
    FROM calls
    WHERE call_status = 'successful'
)
SELECT lead_stage, count(DISTINCT lead_id) AS lead_count
FROM latest WHERE rn = 1 AND call_reason = 'successful_conversion'
GROUP BY lead_stage
