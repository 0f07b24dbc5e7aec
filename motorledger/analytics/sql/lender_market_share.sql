WITH counts AS (
    SELECT reg_period, aliased_brand AS brand, lender, count(*) AS units
    FROM classified_registrations WHERE is_financed AND reg_period IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT *, units / sum(units) OVER market AS share,
           (rank() OVER (market ORDER BY units DESC))::INT AS share_rank
    FROM counts WINDOW market AS (PARTITION BY reg_period, brand)
)
SELECT s.*, s.share - (
           SELECT sum(CASE WHEN p.lender IS NOT DISTINCT FROM s.lender THEN p.share ELSE 0 END)
           FROM shares p
           WHERE p.brand IS NOT DISTINCT FROM s.brand
             AND p.reg_period = s.reg_period - INTERVAL 1 MONTH) AS share_change
FROM shares s
