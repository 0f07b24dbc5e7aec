-- The current rows with their first route and its holder.
SELECT *,
       CASE WHEN lien_2 = 'SI' THEN 'lien' WHEN leasing = 'SI' THEN 'lease'
            WHEN lien_2 IS NOT NULL AND leasing IS NOT NULL THEN 'other'
            ELSE 'unknown' END AS route,
       CASE route WHEN 'lien' THEN creditor_id::VARCHAR WHEN 'lease' THEN lessor_id::VARCHAR
                  WHEN 'other' THEN '' END AS tax_id,
       upper(CASE WHEN route = 'lease' OR (route = 'other' AND file_month IS NOT NULL)
                  THEN lessor_name ELSE creditor_name END) AS entity
FROM current_registrations
