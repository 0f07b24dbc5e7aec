WITH routes AS (
    SELECT src_row, 'lien' AS route, creditor_name AS name
    FROM current_registrations WHERE lien_2 = 'SI'
    UNION ALL
    SELECT src_row, 'lease', lessor_name FROM current_registrations WHERE leasing = 'SI'
    UNION ALL
    SELECT src_row, 'other', CASE WHEN file_month IS NULL THEN creditor_name ELSE lessor_name END
    FROM current_registrations WHERE lien_2 <> 'SI' AND leasing <> 'SI'
    UNION ALL
    SELECT src_row, 'unknown', creditor_name
    FROM current_registrations WHERE (lien_2 IS NULL OR leasing IS NULL) AND file_month IS NULL
)
SELECT src_row, routes.route, vehicle_id, tax_id, upper(name) AS entity
FROM routes JOIN held_registrations USING (src_row)
