SELECT current_city,
       lower(trim(regexp_replace(nfc_normalize(current_city), '\s+', ' ', 'g'))) AS city_key,
       count(*) AS lead_rows
FROM leads WHERE current_city IS NOT NULL
GROUP BY current_city
