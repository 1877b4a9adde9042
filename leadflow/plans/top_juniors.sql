WITH conv_by AS (
    SELECT s.snr_sm_id, c.jnr_sm_id, count(DISTINCT c.lead_id) AS n
    FROM calls c JOIN assignments s ON c.lead_id = s.lead_id
    WHERE c.call_status = 'successful' AND c.call_reason = 'successful_conversion'
    GROUP BY s.snr_sm_id, c.jnr_sm_id
),
ranked AS (
    SELECT snr_sm_id, jnr_sm_id, n, dense_rank() OVER (PARTITION BY snr_sm_id ORDER BY n DESC) AS rnk
    FROM conv_by
)
SELECT snr_sm_id, jnr_sm_id, CAST(n AS BIGINT) AS conv_call, CAST(rnk AS INTEGER) AS rnk
FROM ranked WHERE rnk <= 2
