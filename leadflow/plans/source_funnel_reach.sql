WITH steps(step_no, call_reason) AS (
    VALUES (1, 'lead_introduction'), (2, 'demo_schedule'), (3, 'demo_not_attended'),
           (4, 'post_demo_followup'), (5, 'followup_for_consideration'), (6, 'followup_for_conversion'),
           (7, 'interested_for_conversion'), (8, 'successful_conversion')
),
current_lead AS (
    SELECT lead_id, lead_gen_source FROM (
        SELECT *, row_number() OVER (
            PARTITION BY lead_id
            -- newest version first; rows tied on updated_at are ranked by their other columns, NULL lowest
            ORDER BY updated_at DESC NULLS LAST, age DESC NULLS LAST, gender DESC NULLS LAST,
                     current_city DESC NULLS LAST, current_education DESC NULLS LAST,
                     parent_occupation DESC NULLS LAST, lead_gen_source DESC NULLS LAST,
                     registered_at DESC NULLS LAST
        ) AS rn
        FROM leads WHERE lead_id IS NOT NULL
    ) v WHERE rn = 1
)
SELECT l.lead_gen_source, CAST(s.step_no AS INTEGER) AS step_no, s.call_reason,
       count(DISTINCT c.lead_id) AS leads
FROM calls c
JOIN steps s ON c.call_reason = s.call_reason
JOIN current_lead l ON c.lead_id = l.lead_id
WHERE c.call_status = 'successful'
GROUP BY l.lead_gen_source, s.step_no, s.call_reason
