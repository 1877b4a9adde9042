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
refusals AS (
    SELECT lead_id, 'demo' AS step, reasons_for_not_interested_in_demo AS reason FROM objections
    UNION ALL
    SELECT lead_id, 'consider', reasons_for_not_interested_to_consider FROM objections
    UNION ALL
    SELECT lead_id, 'convert', reasons_for_not_interested_to_convert FROM objections
)
SELECT l.lead_gen_source, r.step,
       lower(trim(regexp_replace(r.reason, '[ \t\r\n]+', ' ', 'g'))) AS reason,
       count(*) AS refusals, count(DISTINCT r.lead_id) AS leads
FROM refusals r JOIN current_lead l ON l.lead_id = r.lead_id
WHERE r.reason IS NOT NULL
GROUP BY ALL
