SELECT * FROM demos WHERE lead_id IS NOT NULL
