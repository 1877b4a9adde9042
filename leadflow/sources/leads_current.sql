SELECT lead_id, age, gender, current_city, current_education, parent_occupation, lead_gen_source,
       registered_at, updated_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY lead_id
        -- newest version first; rows tied on updated_at are ranked by their other columns, NULL lowest
        ORDER BY updated_at DESC NULLS LAST, age DESC NULLS LAST, gender DESC NULLS LAST,
                 current_city DESC NULLS LAST, current_education DESC NULLS LAST,
                 parent_occupation DESC NULLS LAST, lead_gen_source DESC NULLS LAST,
                 registered_at DESC NULLS LAST
    ) AS rn
    FROM leads WHERE lead_id IS NOT NULL
) v
WHERE rn = 1
