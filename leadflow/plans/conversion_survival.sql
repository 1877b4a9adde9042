WITH known AS (
    SELECT lead_id, min(registered_at)::DATE AS registered,
           first(lead_gen_source ORDER BY updated_at DESC, lead_gen_source NULLS LAST) AS lead_gen_source
    FROM leads WHERE lead_id IS NOT NULL GROUP BY lead_id
),
won AS (
    SELECT lead_id, min(call_done_date) AS day FROM calls
    WHERE call_status = 'successful' AND call_reason = 'successful_conversion' GROUP BY lead_id
),
times AS (
    SELECT lead_gen_source, won.day IS NOT NULL AS done,
           greatest(coalesce(won.day, (SELECT max(call_done_date) FROM calls)) - registered, 0) AS days
    FROM known LEFT JOIN won USING (lead_id)
),
steps AS (
    SELECT e.lead_gen_source, e.days::INTEGER AS days, count(*) AS at_risk, count(*) FILTER (t.done AND t.days = e.days) AS converted
    FROM (SELECT DISTINCT lead_gen_source, days FROM times WHERE done) e
    JOIN times t ON t.lead_gen_source IS NOT DISTINCT FROM e.lead_gen_source AND t.days >= e.days
    GROUP BY ALL
)
SELECT s.lead_gen_source, s.days, s.at_risk, s.converted, product(1 - b.converted / b.at_risk) AS open_share
FROM steps s JOIN steps b ON b.lead_gen_source IS NOT DISTINCT FROM s.lead_gen_source AND b.days <= s.days
GROUP BY ALL
