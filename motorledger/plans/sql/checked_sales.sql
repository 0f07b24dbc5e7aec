-- The recent sales with the registry's verdict.
SELECT s.*, v.src_row AS registration_row, report_date, lien_1,
       CASE WHEN creditor_name IS NULL THEN 'SIN PRENDA' ELSE 'CON PRENDA' END AS lien_status,
       coalesce(upper(creditor_name), 'SIN PRENDA') AS validated_lender,
       CASE WHEN creditor_name IS NULL THEN 'SIN PRENDA'
            WHEN upper(creditor_name) LIKE '%LEASING%' THEN 'LEASING'
            ELSE 'CREDITO' END AS validated_type
FROM recent_dealer_sales s LEFT JOIN vehicle_lender v ON v.vehicle_id = s.vehicle_id
