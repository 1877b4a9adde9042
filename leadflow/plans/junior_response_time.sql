WITH units AS (
    SELECT DISTINCT lead_id, jnr_sm_id, assigned_date
    FROM assignments
    WHERE lead_id IS NOT NULL AND jnr_sm_id IS NOT NULL AND assigned_date IS NOT NULL
),
answered AS (
    SELECT u.lead_id, u.jnr_sm_id, u.assigned_date,
           (SELECT min(c.call_done_date) FROM calls c
            WHERE c.lead_id = u.lead_id AND c.jnr_sm_id = u.jnr_sm_id
              AND c.call_done_date >= u.assigned_date) AS first_call
    FROM units u
)
SELECT jnr_sm_id,
       count(*) AS assignments,
       count(first_call) AS answered,
       CAST(median(first_call - assigned_date) AS DOUBLE) AS median_days,
       avg(first_call - assigned_date) AS avg_days
FROM answered
GROUP BY jnr_sm_id
