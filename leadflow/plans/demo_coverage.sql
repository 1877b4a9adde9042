SELECT
    CAST(CASE WHEN (SELECT count(*) FROM demos WHERE lead_id IS NULL) > 0 THEN 0
              ELSE (SELECT count(*) FROM leads
                    WHERE lead_id IS NOT NULL
                      AND lead_id NOT IN (SELECT lead_id FROM demos WHERE lead_id IS NOT NULL)) END AS BIGINT)
        AS leads_without_demo,
    CAST((SELECT count(*) FROM leads WHERE lead_id IN (SELECT lead_id FROM demos)) AS BIGINT) AS leads_with_demo
