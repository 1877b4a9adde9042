SELECT DISTINCT lead_id FROM calls WHERE call_status = 'successful' AND call_reason = 'successful_conversion' AND lead_id IS NOT NULL
