WITH current_row AS (
    SELECT lead_id, current_city, lead_gen_source FROM (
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
),
call_counts AS (SELECT lead_id, count(DISTINCT call_id) AS n FROM calls GROUP BY lead_id),
demo_counts AS (SELECT lead_id, count(*) AS n FROM demos GROUP BY lead_id),
converted AS (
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
)
SELECT r.lead_id, r.current_city, r.lead_gen_source,
       CAST(coalesce(c.n, 0) AS BIGINT) AS call_count,
       CAST(coalesce(d.n, 0) AS BIGINT) AS demo_views,
       r.lead_id IN (SELECT lead_id FROM assignments WHERE lead_id IS NOT NULL) AS assigned,
       r.lead_id IN (SELECT lead_id FROM converted) AS converted,
       l.lead_stage AS latest_stage
FROM current_row r
LEFT JOIN call_counts c ON r.lead_id = c.lead_id
LEFT JOIN demo_counts d ON r.lead_id = d.lead_id
LEFT JOIN latest l ON r.lead_id = l.lead_id AND l.rn = 1
