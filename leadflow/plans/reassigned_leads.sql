SELECT lead_id, count(DISTINCT cycle) AS cycle_count, count(DISTINCT jnr_sm_id) AS junior_count
FROM assignments WHERE lead_id IS NOT NULL
GROUP BY lead_id HAVING count(DISTINCT cycle) >= 2
