WITH current_lead AS (
    SELECT lead_id, lead_gen_source FROM (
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
assigned AS (
    SELECT DISTINCT cycle, lead_id FROM assignments WHERE lead_id IS NOT NULL
),
per_channel AS (
    SELECT a.cycle, l.lead_gen_source, count(*) AS leads
    FROM assigned a LEFT JOIN current_lead l ON l.lead_id = a.lead_id
    GROUP BY a.cycle, l.lead_gen_source
)
SELECT cycle, lead_gen_source, leads,
       ((leads * 20000 + sum(leads) OVER (PARTITION BY cycle))
        // (2 * sum(leads) OVER (PARTITION BY cycle))) / 100.0::DOUBLE AS share_pct
FROM per_channel
