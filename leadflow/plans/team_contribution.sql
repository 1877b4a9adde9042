WITH conv_by AS (
    SELECT s.snr_sm_id, c.jnr_sm_id, count(DISTINCT c.lead_id) AS n
    FROM calls c JOIN assignments s ON c.lead_id = s.lead_id
    WHERE c.call_status = 'successful' AND c.call_reason = 'successful_conversion'
    GROUP BY s.snr_sm_id, c.jnr_sm_id
),
team AS (SELECT snr_sm_id, sum(n) AS n FROM conv_by GROUP BY snr_sm_id),
total AS (SELECT count(DISTINCT lead_id) AS d FROM calls WHERE call_status = 'successful' AND call_reason = 'successful_conversion')
SELECT team.snr_sm_id, CASE WHEN total.d = 0 THEN NULL ELSE CAST((team.n * 20000 + total.d) // (2 * total.d) AS DOUBLE) / 100.0 END AS conversion_percent_breakdown
FROM team CROSS JOIN total
