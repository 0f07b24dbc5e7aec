WITH alike AS (
    SELECT * EXCLUDE (src_row, src_file), min(src_row) AS first_row, count(*) AS copies,
           count(DISTINCT src_file) AS file_count
    FROM registrations GROUP BY ALL
)
SELECT r.*, copies, file_count FROM registrations r JOIN alike ON first_row = r.src_row
