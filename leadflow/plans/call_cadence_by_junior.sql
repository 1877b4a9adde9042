WITH days AS (
    SELECT DISTINCT jnr_sm_id, lead_id, call_done_date
    FROM calls
    WHERE jnr_sm_id IS NOT NULL AND lead_id IS NOT NULL AND call_done_date IS NOT NULL
),
gaps AS (
    SELECT jnr_sm_id, lead_id,
           call_done_date - lag(call_done_date) OVER (PARTITION BY jnr_sm_id, lead_id ORDER BY call_done_date) AS gap
    FROM days
)
SELECT jnr_sm_id,
       count(DISTINCT lead_id) AS leads_followed,
       count(*) AS gaps,
       CAST(median(gap) AS DOUBLE) AS median_gap_days,
       avg(gap) AS avg_gap_days,
       max(gap) AS max_gap_days
FROM gaps
WHERE gap IS NOT NULL
GROUP BY jnr_sm_id
