WITH counts AS (
    SELECT reg_period, aliased_brand AS brand, fuel, count(*) AS n
    FROM classified_registrations WHERE reg_period IS NOT NULL GROUP BY ALL
), zeros AS (
    SELECT unnest((SELECT list(DISTINCT reg_period) FROM counts)) AS reg_period, brand, fuel, 0 AS n
    FROM (SELECT DISTINCT brand, fuel FROM counts)
), filled AS (
    SELECT reg_period, brand, fuel, sum(n)::BIGINT AS units
    FROM (SELECT * FROM counts UNION ALL SELECT * FROM zeros) GROUP BY ALL
)
SELECT f.*, f.units / sum(f.units) OVER (PARTITION BY f.reg_period) AS market_share,
       (sum(f.units) OVER (PARTITION BY f.brand, f.fuel, year(f.reg_period)
                           ORDER BY f.reg_period))::BIGINT AS year_to_date,
       p.units AS units_year_before, (f.units - p.units) / nullif(p.units, 0) AS growth
FROM filled f
LEFT JOIN filled p ON p.brand IS NOT DISTINCT FROM f.brand AND p.fuel IS NOT DISTINCT FROM f.fuel
                  AND p.reg_period = f.reg_period - INTERVAL 12 MONTH
