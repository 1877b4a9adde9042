SELECT step, reason, CAST(count(*) AS BIGINT) AS cnt
FROM (
    SELECT 'demo' AS step, reasons_for_not_interested_in_demo AS reason FROM objections
    UNION ALL SELECT 'consider', reasons_for_not_interested_to_consider FROM objections
    UNION ALL SELECT 'convert', reasons_for_not_interested_to_convert FROM objections
) v
WHERE reason IS NOT NULL
GROUP BY step, reason
