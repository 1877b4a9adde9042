WITH pairs AS (
    SELECT DISTINCT current_city, lead_id FROM leads WHERE lead_id IS NOT NULL
)
SELECT p.current_city, count(DISTINCT p.lead_id) AS leads_with_demo,
       avg(d.watched_percentage) AS avg_watched_percentage
FROM pairs p JOIN demos d ON p.lead_id = d.lead_id
GROUP BY p.current_city
