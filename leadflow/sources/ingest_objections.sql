SELECT * FROM objections WHERE lead_id IS NOT NULL
