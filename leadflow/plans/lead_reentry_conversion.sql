WITH per_lead AS (
    SELECT lead_id, count(DISTINCT updated_at) >= 2 AS reentered
    FROM leads WHERE lead_id IS NOT NULL
    GROUP BY lead_id
),
converted AS (
    SELECT DISTINCT lead_id FROM calls
    WHERE call_status = 'successful' AND call_reason = 'successful_conversion' AND lead_id IS NOT NULL
)
SELECT p.reentered, count(*) AS leads, count(c.lead_id) AS converted,
       CAST(count(c.lead_id) * 100 // count(*) AS BIGINT) AS conversion_pct
FROM per_lead p LEFT JOIN converted c ON c.lead_id = p.lead_id
GROUP BY p.reentered
