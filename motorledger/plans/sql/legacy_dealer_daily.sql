WITH counts AS (
    SELECT r.reg_date, r.aliased_brand AS brand, r.daily_lender AS lender, c.financed,
           showroom_upper AS showroom, dealer_upper AS dealer, r.fuel, c.finance_type,
           count(*) AS units
    FROM legacy_registrations r
    JOIN classified_registrations c ON c.src_row = r.src_row
    LEFT JOIN recent_dealer_sales s ON s.vehicle_id IS NOT DISTINCT FROM r.vehicle_id
    GROUP BY ALL
)
SELECT counts.*, is_working_day, day_note
FROM counts LEFT JOIN dated_calendar ON cal_date IS NOT DISTINCT FROM reg_date
