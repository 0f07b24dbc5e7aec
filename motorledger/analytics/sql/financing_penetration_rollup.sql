WITH levels AS (
    SELECT *, unnest([1, 2, 3, 4]) AS depth FROM classified_registrations WHERE reg_year IS NOT NULL
)
SELECT reg_year, ['nation', 'zone', 'department', 'municipality'][depth] AS geo_level,
       CASE WHEN depth > 1 THEN upper(sales_zone) END AS sales_zone,
       CASE WHEN depth > 2 THEN upper(department) END AS department,
       CASE WHEN depth > 3 THEN upper(municipality) END AS municipality, count(*) AS units,
       count(*) FILTER (finance_type = 'LEASING ') AS lease_units,
       count(*) FILTER (finance_type = 'NO LEASING ') AS credit_units,
       avg(is_financed::INT) AS penetration, count(DISTINCT vehicle_key) AS vehicles
FROM levels GROUP BY ALL
