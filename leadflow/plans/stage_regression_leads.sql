WITH ranked AS (
    SELECT lead_id, call_done_date, lead_stage,
           CASE lead_stage WHEN 'lead' THEN 1 WHEN 'awareness' THEN 2 WHEN 'consideration' THEN 3
                           WHEN 'conversion' THEN 4 END AS stage_no,
           row_number() OVER (
               PARTITION BY lead_id
               ORDER BY call_done_date DESC NULLS LAST, CASE call_reason WHEN 'successful_conversion' THEN 1 WHEN 'interested_for_conversion' THEN 2 WHEN 'followup_for_conversion' THEN 3 WHEN 'followup_for_consideration' THEN 4 WHEN 'post_demo_followup' THEN 5 WHEN 'demo_not_attended' THEN 6 WHEN 'demo_schedule' THEN 7 WHEN 'lead_introduction' THEN 8 ELSE 9 END,
                        lead_stage ASC NULLS LAST, call_reason ASC NULLS LAST) AS rn
    FROM calls
    WHERE call_status = 'successful' AND lead_id IS NOT NULL
),
furthest AS (
    SELECT lead_id, max(stage_no) AS furthest_no FROM ranked GROUP BY lead_id
)
SELECT r.lead_id,
       CASE f.furthest_no WHEN 1 THEN 'lead' WHEN 2 THEN 'awareness' WHEN 3 THEN 'consideration'
                          WHEN 4 THEN 'conversion' END AS furthest_stage,
       r.lead_stage AS current_stage,
       r.call_done_date AS latest_call_date
FROM ranked r JOIN furthest f ON f.lead_id = r.lead_id
WHERE r.rn = 1 AND r.stage_no < f.furthest_no
