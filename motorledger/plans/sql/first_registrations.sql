-- The first current registration of each vehicle.
SELECT * FROM current_registrations
WHERE vehicle_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_key ORDER BY src_row) = 1
