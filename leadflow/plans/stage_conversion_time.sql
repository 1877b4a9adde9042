WITH steps(lead_stage, next_stage) AS (
    VALUES ('lead', 'awareness'), ('awareness', 'consideration'), ('consideration', 'conversion')
),
firsts AS (
    SELECT lead_id, lead_stage, min(call_done_date) AS first_date
    FROM calls
    WHERE call_status = 'successful' AND lead_id IS NOT NULL
    GROUP BY lead_id, lead_stage
),
spans AS (
    SELECT s.lead_stage, b.first_date - a.first_date AS days
    FROM steps s
    JOIN firsts a ON a.lead_stage = s.lead_stage
    JOIN firsts b ON b.lead_stage = s.next_stage AND b.lead_id = a.lead_id
    WHERE a.first_date IS NOT NULL AND b.first_date IS NOT NULL
)
SELECT s.lead_stage, s.next_stage,
       count(sp.days) FILTER (WHERE sp.days >= 0) AS leads,
       CAST(median(sp.days) FILTER (WHERE sp.days >= 0) AS DOUBLE) AS median_days,
       CAST(avg(sp.days) FILTER (WHERE sp.days >= 0) AS DOUBLE) AS avg_days,
       count(sp.days) FILTER (WHERE sp.days < 0) AS out_of_order_leads
FROM steps s LEFT JOIN spans sp ON sp.lead_stage = s.lead_stage
GROUP BY s.lead_stage, s.next_stage
