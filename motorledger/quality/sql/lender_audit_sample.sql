SELECT src_row, creditor_name, file_month,
       (row_number() OVER (stratum ORDER BY sha256('audit:' || src_row)))::INT AS draw_no,
       count(*) OVER stratum AS stratum_size, stratum_size / least(stratum_size, 25) AS weight,
       vehicle_id, creditor_id
FROM current_registrations WHERE lien_1 = 'SI'
WINDOW stratum AS (PARTITION BY creditor_name, file_month)
QUALIFY draw_no <= 25
