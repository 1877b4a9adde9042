WITH days AS (
    SELECT lead_id, call_done_date AS day,
           bool_or(coalesce(call_status = 'successful' AND call_reason = 'interested_for_conversion', false)) AS interested,
           bool_or(coalesce(call_status = 'successful' AND call_reason = 'successful_conversion', false)) AS converted
    FROM calls WHERE lead_id IS NOT NULL GROUP BY lead_id, call_done_date
)
SELECT i.lead_id, i.day AS interested_date, i.day + 7 AS due_date,
       (SELECT min(n.day) FROM days n WHERE n.lead_id = i.lead_id AND n.day > i.day + 7) AS next_call_date
FROM days i
WHERE i.interested AND i.day + 7 < (SELECT max(call_done_date) FROM calls)
  AND NOT EXISTS (SELECT 1 FROM days c WHERE c.lead_id = i.lead_id AND c.converted AND c.day <= i.day)
  AND NOT EXISTS (SELECT 1 FROM days f WHERE f.lead_id = i.lead_id AND f.day > i.day AND f.day <= i.day + 7)
