WITH steps(step_no, call_reason) AS (
    VALUES (1, 'lead_introduction'), (2, 'demo_schedule'), (3, 'demo_not_attended'),
           (4, 'post_demo_followup'), (5, 'followup_for_consideration'), (6, 'followup_for_conversion'),
           (7, 'interested_for_conversion'), (8, 'successful_conversion')
),
reached AS (
    SELECT call_reason, count(DISTINCT lead_id) AS leads FROM calls
    WHERE call_status = 'successful' AND lead_id IS NOT NULL
    GROUP BY call_reason
)
SELECT CAST(s.step_no AS INTEGER) AS step_no, s.call_reason, CAST(coalesce(r.leads, 0) AS BIGINT) AS leads
FROM steps s LEFT JOIN reached r ON s.call_reason = r.call_reason
