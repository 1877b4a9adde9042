SELECT CAST(count(*) AS BIGINT) AS cnt, reason AS common_reasons
FROM (
    SELECT reasons_for_not_interested_in_demo AS reason FROM objections
    UNION ALL SELECT reasons_for_not_interested_to_consider FROM objections
    UNION ALL SELECT reasons_for_not_interested_to_convert FROM objections
) v
GROUP BY reason
