-- The first sale of each vehicle.
SELECT * FROM keyed_sales
WHERE vehicle_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_key ORDER BY src_row) = 1
