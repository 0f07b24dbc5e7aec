SELECT report_date, brand, sales_zone, dealer_upper AS dealer,
       coalesce(upper(creditor_name), 'SIN PRENDA') AS validated_lender, lien_1,
       CASE WHEN creditor_name IS NULL THEN 'SIN PRENDA' ELSE 'CREDITO' END AS validated_type,
       count(*) AS units
FROM recent_dealer_sales s
LEFT JOIN legacy_vehicle_lender v ON v.vehicle_id IS NOT DISTINCT FROM s.vehicle_id
GROUP BY ALL
