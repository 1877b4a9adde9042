WITH refusals AS (
    SELECT lead_id, 'demo' AS step, reasons_for_not_interested_in_demo AS reason FROM objections
    UNION ALL
    SELECT lead_id, 'consider', reasons_for_not_interested_to_consider FROM objections
    UNION ALL
    SELECT lead_id, 'convert', reasons_for_not_interested_to_convert FROM objections
),
viewers AS (
    SELECT DISTINCT lead_id FROM demos WHERE lead_id IS NOT NULL
)
SELECT v.lead_id IS NOT NULL AS has_demo, r.step,
       lower(trim(regexp_replace(r.reason, '[ \t\r\n]+', ' ', 'g'))) AS reason,
       count(*) AS refusals, count(DISTINCT r.lead_id) AS leads
FROM refusals r LEFT JOIN viewers v ON v.lead_id = r.lead_id
WHERE r.reason IS NOT NULL AND r.lead_id IS NOT NULL
GROUP BY ALL
