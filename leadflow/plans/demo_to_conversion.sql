WITH ids AS (SELECT DISTINCT lead_id FROM leads WHERE lead_id IS NOT NULL),
converted AS (
    SELECT DISTINCT lead_id FROM calls WHERE call_status = 'successful' AND call_reason = 'successful_conversion' AND lead_id IS NOT NULL
),
flags AS (
    SELECT i.lead_id,
           i.lead_id IN (SELECT lead_id FROM demos WHERE lead_id IS NOT NULL) AS has_demo,
           i.lead_id IN (SELECT lead_id FROM converted) AS is_converted
    FROM ids i
)
SELECT has_demo, count(*) AS leads, count(CASE WHEN is_converted THEN 1 END) AS converted,
       CAST(100 * count(CASE WHEN is_converted THEN 1 END) // count(*) AS BIGINT) AS conversion_pct
FROM flags GROUP BY has_demo
