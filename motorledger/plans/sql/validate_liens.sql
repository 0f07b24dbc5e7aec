SELECT src_row, vehicle_id, sale_year || ' ' || month_text AS cohort, registration_row, lien_status,
       validated_lender, validated_type
FROM checked_sales
