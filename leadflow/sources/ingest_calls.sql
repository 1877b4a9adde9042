SELECT DISTINCT * FROM calls WHERE lead_id IS NOT NULL
