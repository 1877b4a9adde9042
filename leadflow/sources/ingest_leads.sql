SELECT * FROM leads WHERE lead_id IS NOT NULL
