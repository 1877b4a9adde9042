WITH events AS (
    SELECT DISTINCT call_id, lead_id, call_done_date, lead_stage FROM calls
    WHERE call_status = 'successful' AND lead_id IS NOT NULL
      AND lead_stage IS NOT NULL AND call_done_date IS NOT NULL
),
ordered AS (
    SELECT lead_id, lead_stage,
           lag(lead_stage) OVER (PARTITION BY lead_id ORDER BY call_done_date, call_id) AS prev_stage
    FROM events
)
SELECT prev_stage AS from_stage, lead_stage AS to_stage, count(*) AS transitions,
       count(DISTINCT lead_id) AS leads
FROM ordered WHERE prev_stage IS NOT NULL AND prev_stage <> lead_stage
GROUP BY prev_stage, lead_stage
