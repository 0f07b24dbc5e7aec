WITH counts AS (
    SELECT upper(department) AS department, reg_date, count(*) AS n,
           count(*) FILTER (is_financed) AS financed
    FROM classified_registrations WHERE reg_date IS NOT NULL GROUP BY ALL
), days AS (
    SELECT department,
           unnest(generate_series(min(reg_date), max(reg_date), INTERVAL 1 DAY))::DATE AS reg_date
    FROM counts GROUP BY department
)
SELECT d.department, d.reg_date,
       coalesce(sum(n) FILTER (c.reg_date = d.reg_date), 0)::BIGINT AS units,
       coalesce(sum(n) FILTER (c.reg_date >= d.reg_date - 6), 0)::BIGINT AS units_7d,
       coalesce(sum(n), 0)::BIGINT AS units_30d, coalesce(sum(financed), 0)::BIGINT AS financed_30d,
       sum(financed) / sum(n) AS financing_rate_30d
FROM days d
LEFT JOIN counts c ON c.department IS NOT DISTINCT FROM d.department
                  AND c.reg_date BETWEEN d.reg_date - 29 AND d.reg_date
GROUP BY ALL
