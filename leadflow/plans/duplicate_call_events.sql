SELECT call_id, count(*) AS copies FROM calls
GROUP BY call_id HAVING count(*) > 1
