SELECT DISTINCT lead_id FROM leads
WHERE lead_id IS NOT NULL
  AND lead_id NOT IN (SELECT lead_id FROM calls WHERE lead_id IS NOT NULL)
