WITH converted AS (
    SELECT DISTINCT lead_id FROM calls WHERE call_status = 'successful' AND call_reason = 'successful_conversion' AND lead_id IS NOT NULL
),
latest AS (
    SELECT lead_id, call_done_date, lead_stage, call_reason,
           row_number() OVER (
               PARTITION BY lead_id
               ORDER BY call_done_date DESC NULLS LAST, CASE call_reason WHEN 'successful_conversion' THEN 1 WHEN 'interested_for_conversion' THEN 2 WHEN 'followup_for_conversion' THEN 3 WHEN 'followup_for_consideration' THEN 4 WHEN 'post_demo_followup' THEN 5 WHEN 'demo_not_attended' THEN 6 WHEN 'demo_schedule' THEN 7 WHEN 'lead_introduction' THEN 8 ELSE 9 END,
                        lead_stage ASC NULLS LAST, call_reason ASC NULLS LAST) AS rn
    FROM calls
    WHERE call_status = 'successful' AND lead_id IS NOT NULL
),
current_total AS (
    SELECT count(*) AS d FROM latest WHERE rn = 1 AND call_reason = 'successful_conversion'
),
by_age AS (
    SELECT l.age, count(DISTINCT l.lead_id) AS n
    FROM leads l JOIN converted c ON l.lead_id = c.lead_id
    GROUP BY l.age
)
SELECT a.age, CASE WHEN t.d = 0 THEN NULL ELSE CAST((a.n * 20000 + t.d) // (2 * t.d) AS DOUBLE) / 100.0 END AS conversion_percentage
FROM by_age a CROSS JOIN current_total t
