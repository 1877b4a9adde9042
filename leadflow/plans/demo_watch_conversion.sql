WITH per_lead AS (
    SELECT lead_id, max(watched_percentage) AS any_watched,
           max(watched_percentage) FILTER (watched_percentage BETWEEN 0 AND 100) AS max_watched
    FROM demos WHERE lead_id IS NOT NULL
    GROUP BY lead_id
),
converted AS (
    SELECT DISTINCT lead_id FROM calls
    WHERE call_status = 'successful' AND call_reason = 'successful_conversion' AND lead_id IS NOT NULL
),
banded AS (
    SELECT CASE WHEN p.any_watched IS NULL THEN 'unknown'
                WHEN p.max_watched IS NULL THEN 'invalid'
                WHEN p.max_watched < 25 THEN '0-24'
                WHEN p.max_watched < 50 THEN '25-49'
                WHEN p.max_watched < 75 THEN '50-74'
                ELSE '75-100' END AS watch_band,
           c.lead_id AS converted_id
    FROM per_lead p LEFT JOIN converted c ON c.lead_id = p.lead_id
)
SELECT watch_band, count(*) AS leads, count(converted_id) AS converted,
       CAST(count(converted_id) * 100 // count(*) AS BIGINT) AS conversion_pct
FROM banded
GROUP BY watch_band
