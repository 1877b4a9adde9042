WITH pairs AS (
    SELECT DISTINCT lower(trim(language)) AS language, lead_id
    FROM demos WHERE lead_id IS NOT NULL
),
converted AS (
    SELECT DISTINCT lead_id FROM calls
    WHERE call_status = 'successful' AND call_reason = 'successful_conversion' AND lead_id IS NOT NULL
)
SELECT p.language, count(*) AS leads, count(c.lead_id) AS converted,
       CAST(count(c.lead_id) * 100 // count(*) AS BIGINT) AS conversion_pct
FROM pairs p LEFT JOIN converted c ON c.lead_id = p.lead_id
GROUP BY p.language
