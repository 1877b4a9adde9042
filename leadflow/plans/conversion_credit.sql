WITH won AS (
    SELECT DISTINCT call_id, lead_id, jnr_sm_id, call_reason, call_done_date
    FROM calls WHERE call_status = 'successful' AND lead_id IS NOT NULL
),
counted AS (
    SELECT w.lead_id, w.jnr_sm_id, 1.0::DOUBLE / count(*) OVER (PARTITION BY w.lead_id) AS part
    FROM won w
    JOIN (SELECT lead_id, min(call_done_date) AS day FROM won WHERE call_reason = 'successful_conversion' GROUP BY lead_id) f
      ON w.lead_id = f.lead_id AND w.call_done_date <= f.day
)
SELECT jnr_sm_id, sum(part) AS credit, count(DISTINCT lead_id) AS leads FROM counted GROUP BY jnr_sm_id
