WITH units AS (
    SELECT DISTINCT snr_sm_id, cycle, jnr_sm_id, lead_id
    FROM assignments
    WHERE lead_id IS NOT NULL AND jnr_sm_id IS NOT NULL
),
flags AS (
    SELECT u.snr_sm_id, u.cycle,
           EXISTS (SELECT 1 FROM calls c WHERE c.lead_id = u.lead_id AND c.jnr_sm_id = u.jnr_sm_id) AS by_assigned,
           EXISTS (SELECT 1 FROM calls c WHERE c.lead_id = u.lead_id) AS called
    FROM units u
)
SELECT snr_sm_id, cycle,
       count(*) AS assignments,
       count(*) FILTER (WHERE by_assigned) AS called_by_assigned,
       count(*) FILTER (WHERE called AND NOT by_assigned) AS called_by_others_only,
       count(*) FILTER (WHERE NOT called) AS never_called
FROM flags
GROUP BY snr_sm_id, cycle
