WITH current_lead AS (
    SELECT lead_id, registered_at FROM (
        SELECT *, row_number() OVER (
            PARTITION BY lead_id
            -- newest version first; rows tied on updated_at are ranked by their other columns, NULL lowest
            ORDER BY updated_at DESC NULLS LAST, age DESC NULLS LAST, gender DESC NULLS LAST,
                     current_city DESC NULLS LAST, current_education DESC NULLS LAST,
                     parent_occupation DESC NULLS LAST, lead_gen_source DESC NULLS LAST,
                     registered_at DESC NULLS LAST
        ) AS rn
        FROM leads WHERE lead_id IS NOT NULL
    ) v WHERE rn = 1
),
conversions AS (
    SELECT lead_id, min(call_done_date) AS first_conversion_date
    FROM calls
    WHERE call_status = 'successful' AND call_reason = 'successful_conversion' AND lead_id IS NOT NULL
    GROUP BY lead_id
),
per_lead AS (
    SELECT CAST(date_trunc('month', CAST(l.registered_at AS DATE)) AS DATE) AS cohort_month,
           c.lead_id AS converted_id,
           c.first_conversion_date - CAST(l.registered_at AS DATE) AS days
    FROM current_lead l LEFT JOIN conversions c ON c.lead_id = l.lead_id
)
SELECT cohort_month, count(*) AS leads,
       count(*) FILTER (WHERE days <= 30) AS converted_by_day_30,
       count(*) FILTER (WHERE days <= 90) AS converted_by_day_90,
       count(converted_id) AS converted,
       CAST(count(converted_id) * 100 // count(*) AS BIGINT) AS conversion_pct
FROM per_lead
GROUP BY cohort_month
