WITH touches AS (
    SELECT DISTINCT lead_id, call_done_date, call_reason,
           list_position(['lead_introduction', 'demo_schedule', 'demo_not_attended', 'post_demo_followup',
                          'followup_for_consideration', 'followup_for_conversion', 'interested_for_conversion',
                          'successful_conversion'], call_reason) AS step
    FROM calls
    WHERE call_status = 'successful' AND lead_id IS NOT NULL
),
marked AS (
    SELECT *, lag(call_reason) OVER (PARTITION BY lead_id ORDER BY call_done_date NULLS FIRST, step) AS before
    FROM touches WHERE step > 0
),
paths AS (
    SELECT string_agg(call_reason, '>' ORDER BY call_done_date NULLS FIRST, step) AS path, count(*)::INTEGER AS steps
    FROM marked WHERE before IS DISTINCT FROM call_reason
    GROUP BY lead_id
    HAVING bool_or(call_reason = 'successful_conversion')
)
SELECT path, steps, count(*) AS leads FROM paths GROUP BY path, steps
