SELECT count(DISTINCT lead_id) AS lead_count, lead_gen_source
FROM leads GROUP BY lead_gen_source
ORDER BY lead_count DESC
