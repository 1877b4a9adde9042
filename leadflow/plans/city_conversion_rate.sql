WITH converted AS (
    SELECT DISTINCT lead_id FROM calls WHERE call_status = 'successful' AND call_reason = 'successful_conversion' AND lead_id IS NOT NULL
),
city_total AS (
    SELECT current_city, count(DISTINCT lead_id) AS total FROM leads GROUP BY current_city
),
city_conv AS (
    SELECT l.current_city, count(DISTINCT l.lead_id) AS n
    FROM leads l JOIN converted c ON l.lead_id = c.lead_id
    GROUP BY l.current_city
)
SELECT t.current_city,
       CAST(coalesce(v.n, 0) * 100 // nullif(t.total, 0) AS BIGINT) AS conversion_rate_in_percentage
FROM city_total t LEFT JOIN city_conv v ON t.current_city = v.current_city
ORDER BY conversion_rate_in_percentage DESC NULLS LAST
