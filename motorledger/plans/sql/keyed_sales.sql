-- All dealer sales with their derived key, period and canonical showroom.
SELECT s.*,
       nullif(regexp_replace(vehicle_id, '[\s\x0B\x85\pZ]', '', 'g'), '') AS vehicle_key,
       CASE WHEN sale_year BETWEEN 1000 AND 9999
            THEN TRY(make_date(sale_year, sale_month, 1)) END AS sale_period,
       coalesce(a.canonical, upper(showroom)) AS aliased_showroom
FROM dealer_sales s
LEFT JOIN first_aliases a ON a.alias_kind = 'showroom' AND a.spelling = upper(showroom)
