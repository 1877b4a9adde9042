WITH converted AS (
    SELECT DISTINCT lead_id FROM calls
    WHERE call_status = 'successful' AND call_reason = 'successful_conversion' AND lead_id IS NOT NULL
),
per_cycle AS (
    SELECT a.snr_sm_id, a.cycle,
           count(DISTINCT a.lead_id) AS leads_assigned,
           count(DISTINCT c.lead_id) AS leads_converted
    FROM assignments a LEFT JOIN converted c ON c.lead_id = a.lead_id
    WHERE a.cycle IS NOT NULL
    GROUP BY a.snr_sm_id, a.cycle
),
pct AS (
    SELECT *, CAST(CASE WHEN leads_assigned > 0 THEN leads_converted * 100 // leads_assigned END AS BIGINT)
                  AS conversion_pct
    FROM per_cycle
)
SELECT snr_sm_id, cycle, leads_assigned, leads_converted, conversion_pct,
       lag(cycle) OVER (PARTITION BY snr_sm_id ORDER BY cycle) AS previous_cycle,
       conversion_pct - lag(conversion_pct) OVER (PARTITION BY snr_sm_id ORDER BY cycle) AS change_pct
FROM pct
