SELECT r.*, coalesce(file_month, reg_period) AS report_date, route, tax_id,
       upper(CASE WHEN route = 'lease' OR (route = 'other' AND file_month IS NOT NULL)
                  THEN lessor_name ELSE creditor_name END) AS entity
FROM registrations r
JOIN legacy_registrations l ON l.src_row = r.src_row
JOIN route_liens_overlapping o ON o.src_row = r.src_row
