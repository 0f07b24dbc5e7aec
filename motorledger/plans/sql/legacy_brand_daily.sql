WITH counts AS (
    SELECT reg_date, brand, sales_zone, model_family, lender, financed, model_line, showroom, fuel,
           finance_type, count(*) AS units
    FROM legacy_enriched_registrations GROUP BY ALL
)
SELECT counts.*, is_working_day, day_note
FROM counts LEFT JOIN dated_calendar ON cal_date IS NOT DISTINCT FROM reg_date
