WITH converted AS (
    SELECT DISTINCT lead_id FROM calls
    WHERE call_status = 'successful' AND call_reason = 'successful_conversion' AND lead_id IS NOT NULL
),
held AS (
    SELECT DISTINCT a.lead_id, a.jnr_sm_id
    FROM assignments a
    JOIN (SELECT lead_id, max(assigned_date) AS latest FROM assignments GROUP BY lead_id) l
      ON a.lead_id = l.lead_id AND a.assigned_date = l.latest
    WHERE a.lead_id NOT IN (SELECT lead_id FROM converted)
),
stages AS (
    SELECT lead_id, lead_stage, row_number() OVER (
        PARTITION BY lead_id
        ORDER BY call_done_date DESC NULLS LAST,
                 coalesce(list_position(['successful_conversion', 'interested_for_conversion', 'followup_for_conversion',
                                         'followup_for_consideration', 'post_demo_followup', 'demo_not_attended',
                                         'demo_schedule', 'lead_introduction'], call_reason), 9),
                 lead_stage NULLS LAST) AS nth
    FROM calls WHERE call_status = 'successful'
),
list AS (
    SELECT h.jnr_sm_id, h.lead_id,
           (SELECT max(call_done_date) FROM calls c WHERE c.lead_id = h.lead_id) AS last_call_date,
           s.lead_stage AS latest_stage,
           EXISTS (SELECT 1 FROM objections o WHERE o.lead_id = h.lead_id) AS refused
    FROM held h LEFT JOIN stages s ON s.lead_id = h.lead_id AND s.nth = 1
)
SELECT jnr_sm_id,
       row_number() OVER (PARTITION BY jnr_sm_id ORDER BY refused, last_call_date NULLS FIRST, lead_id) AS position,
       lead_id, last_call_date, latest_stage, refused
FROM list
