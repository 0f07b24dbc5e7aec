WITH sold AS (
    SELECT * FROM keyed_sales
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY src_row) = 1
)
SELECT e.* REPLACE (
           regexp_replace(r.vehicle_id, '[\s\x0B\x85\pZ]', '', 'g') AS vehicle_key,
           r.aliased_brand AS brand, r.creditor_name AS creditor_name, r.daily_lender AS lender,
           s.aliased_showroom AS showroom, s.site_id AS site_id, t.site_name AS site_name,
           t.country AS country, t.city AS city, t.longitude AS longitude, t.latitude AS latitude)
FROM enriched_registrations e
JOIN legacy_registrations r ON r.src_row = e.src_row
LEFT JOIN sold s ON s.vehicle_key IS NOT DISTINCT FROM r.vehicle_key
                AND (s.vehicle_id IS NULL) = (r.vehicle_id IS NULL)
LEFT JOIN (SELECT DISTINCT * EXCLUDE (src_row) FROM sites) t
       ON t.site_id IS NOT DISTINCT FROM s.site_id
