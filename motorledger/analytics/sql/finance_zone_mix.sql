WITH least_zones AS (
    SELECT * FROM canonical_zones
    QUALIFY row_number() OVER (PARTITION BY showroom
                               ORDER BY finance_zone NULLS LAST, market_type NULLS LAST) = 1
)
SELECT reg_period, finance_zone, market_type,
       count(*) FILTER (finance_type = 'LEASING ') AS lease_units,
       count(*) FILTER (finance_type = 'NO LEASING ') AS credit_units,
       count(*) FILTER (finance_type = 'NO PRENDA') AS unfinanced_units
FROM classified_registrations
JOIN first_sales USING (vehicle_key)
LEFT JOIN first_sites USING (site_id)
LEFT JOIN least_zones z ON z.showroom = upper(site_name)
GROUP BY ALL
