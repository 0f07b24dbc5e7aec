SELECT vehicle_id, src_row, creditor_name, lien_1, model_family,
       report_date, period_lender AS lender
FROM legacy_registrations
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY file_date NULLS LAST, src_row) = 1
