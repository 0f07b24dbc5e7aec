SELECT vehicle_key,
       CASE WHEN r.src_row IS NULL THEN 'sale_only' WHEN s.src_row IS NULL THEN 'registration_only'
            WHEN aliased_brand = 'RENAULT' THEN 'matched' ELSE 'other_brand' END AS status,
       s.src_row AS sale_row, r.src_row AS registration_row, upper(dealer) AS dealer,
       date_diff('month', sale_period, reg_period)::INT AS lag_months
FROM first_sales s FULL JOIN first_registrations r USING (vehicle_key)
WHERE s.src_row IS NOT NULL OR aliased_brand = 'RENAULT'
