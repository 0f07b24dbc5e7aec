WITH due AS (
    SELECT reg_period, 'creditor' AS lookup_name, creditor_name AS answer
    FROM current_registrations WHERE lien_1 = 'SI'
    UNION ALL
    SELECT reg_period, 'lessor', lessor_name FROM current_registrations WHERE leasing = 'SI'
    UNION ALL
    SELECT reg_period, 'sale', s.src_file
    FROM current_registrations LEFT JOIN first_sales s USING (vehicle_key)
    WHERE aliased_brand = 'RENAULT'
    UNION ALL
    SELECT reg_period, 'site', t.site_id
    FROM current_registrations JOIN first_sales s USING (vehicle_key)
    LEFT JOIN first_sites t ON t.site_id = s.site_id
    WHERE aliased_brand = 'RENAULT'
    UNION ALL
    SELECT reg_period, 'calendar', cal_date::VARCHAR
    FROM current_registrations LEFT JOIN calendar_days ON cal_date = reg_date
)
SELECT reg_period, lookup_name, count(*) AS due_rows, count(answer) AS hit_rows,
       count(answer) / count(*) AS hit_rate
FROM due GROUP BY ALL
