WITH days AS (
    SELECT cal_date AS work_date, date_trunc('month', cal_date)::DATE AS reg_period,
           (row_number() OVER (month ORDER BY cal_date))::INT AS working_day_no,
           count(*) OVER month AS working_days
    FROM calendar_days WHERE is_working_day = 1
    WINDOW month AS (PARTITION BY date_trunc('month', cal_date))
), assigned AS (
    SELECT src_row, aliased_brand AS brand, reg_period,
           coalesce(min(work_date) FILTER (work_date >= reg_date), max(work_date)) AS belongs_to
    FROM classified_registrations JOIN days USING (reg_period)
    WHERE reg_date IS NOT NULL GROUP BY ALL
), paced AS (
    SELECT brand, reg_period, work_date, working_day_no, working_days,
           count(*) FILTER (belongs_to = work_date) AS units,
           count(*) FILTER (belongs_to <= work_date) AS month_to_date
    FROM assigned JOIN days USING (reg_period) WHERE work_date <= DATE '2022-06-15' GROUP BY ALL
)
SELECT d.brand, d.work_date, d.working_day_no, d.units, d.month_to_date,
       p.month_to_date AS previous_month_to_date,
       d.month_to_date / d.working_day_no * d.working_days AS projected_units
FROM paced d
LEFT JOIN paced p ON p.brand IS NOT DISTINCT FROM d.brand AND p.working_day_no = d.working_day_no
                 AND p.reg_period = d.reg_period - INTERVAL 1 MONTH
