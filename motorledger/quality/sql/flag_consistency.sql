WITH states AS (
    SELECT file_month, creditor_id, lessor_id,
           [CASE WHEN flag = 'SI' THEN 'yes' WHEN flag = 'NO' THEN 'no'
                 WHEN flag IS NULL THEN 'missing' ELSE 'odd' END
            FOR flag IN [lien_1, lien_2, leasing]] AS state
    FROM current_registrations
)
SELECT file_month, state[1] AS lien_1_state, state[2] AS lien_2_state, state[3] AS leasing_state,
       count(*) AS units, count(creditor_id) AS with_creditor, count(lessor_id) AS with_lessor,
       count(*) / sum(count(*)) OVER (PARTITION BY file_month) AS share,
       state[3] <> 'yes' AND (state[1] = 'yes') <> (state[2] = 'yes') AS jobs_disagree
FROM states GROUP BY file_month, state
