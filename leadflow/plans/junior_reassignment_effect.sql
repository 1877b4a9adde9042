WITH per_lead AS (
    SELECT lead_id, count(DISTINCT jnr_sm_id) AS juniors, count(DISTINCT cycle) AS cycles
    FROM assignments
    WHERE lead_id IS NOT NULL AND jnr_sm_id IS NOT NULL
    GROUP BY lead_id
),
converted AS (
    SELECT DISTINCT lead_id FROM calls
    WHERE call_status = 'successful' AND call_reason = 'successful_conversion' AND lead_id IS NOT NULL
),
paths AS (
    SELECT CASE WHEN p.juniors >= 2 THEN 'changed_junior'
                WHEN p.cycles >= 2 THEN 'kept_junior'
                ELSE 'single_cycle' END AS assignment_path,
           c.lead_id AS converted_id
    FROM per_lead p LEFT JOIN converted c ON c.lead_id = p.lead_id
)
SELECT assignment_path, count(*) AS leads, count(converted_id) AS converted,
       CAST(count(converted_id) * 100 // count(*) AS BIGINT) AS conversion_pct
FROM paths
GROUP BY assignment_path
