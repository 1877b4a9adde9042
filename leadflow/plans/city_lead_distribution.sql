WITH converted AS (
    SELECT DISTINCT lead_id FROM calls WHERE call_status = 'successful' AND call_reason = 'successful_conversion' AND lead_id IS NOT NULL
),
city_conv AS (
    SELECT l.current_city, count(DISTINCT l.lead_id) AS conv_cnt
    FROM leads l JOIN converted c ON l.lead_id = c.lead_id
    GROUP BY l.current_city
),
city_total AS (
    SELECT current_city, count(DISTINCT lead_id) AS total_lead_cnt FROM leads GROUP BY current_city
)
SELECT v.current_city, t.total_lead_cnt, v.conv_cnt,
       CAST(v.conv_cnt * 100 // t.total_lead_cnt AS BIGINT) AS conv_percent
FROM city_conv v LEFT JOIN city_total t ON v.current_city = t.current_city
