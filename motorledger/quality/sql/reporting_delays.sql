-- Every registration's exact delay until it first appeared in a monthly file.
SELECT upper(department) AS department,
       (file_date - reg_date)::INT AS delay
FROM dated_registrations
WHERE file_date IS NOT NULL AND vehicle_key IS NOT NULL AND reg_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_key, reg_date ORDER BY file_date, src_row) = 1
