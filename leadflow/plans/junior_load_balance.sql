WITH loads AS (
    SELECT cycle, jnr_sm_id, count(DISTINCT lead_id) AS load
    FROM assignments
    WHERE jnr_sm_id IS NOT NULL AND lead_id IS NOT NULL
    GROUP BY cycle, jnr_sm_id
)
SELECT cycle, count(*) AS juniors, max(load) AS largest_load,
       CAST(median(load) AS DOUBLE) AS median_load, min(load) AS smallest_load
FROM loads
GROUP BY cycle
