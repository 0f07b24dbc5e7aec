WITH counts AS (
    SELECT upper(department) AS department, reg_date AS work_date, count(*) AS n
    FROM current_registrations WHERE reg_date IS NOT NULL AND department IS NOT NULL GROUP BY ALL
), days AS (
    SELECT list(cal_date) AS dates FROM calendar_days
    WHERE is_working_day = 1
      AND cal_date BETWEEN (SELECT min(work_date) FROM counts) AND DATE '2022-06-15'
), series AS (
    SELECT department, work_date, coalesce(n, 0) AS units
    FROM (SELECT department, unnest((SELECT dates FROM days)) AS work_date
          FROM (SELECT DISTINCT department FROM counts))
    LEFT JOIN counts USING (department, work_date)
)
SELECT *, median(units::DOUBLE) OVER earlier AS usual_units,
       mad(units::DOUBLE) OVER earlier AS spread,
       abs(units - usual_units) > 5 * greatest(spread, 1) AS is_anomaly
FROM series
WINDOW earlier AS (PARTITION BY department ORDER BY work_date
                   ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 20
