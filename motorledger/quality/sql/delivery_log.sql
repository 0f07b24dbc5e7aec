SELECT src_file, count(*) AS row_count, file_date, file_month,
       nullif(first(src_file) OVER newest, src_file) AS replaced_by,
       greatest(count(*) - first(count(*)) OVER newest, 0) AS rows_lost
FROM dated_registrations GROUP BY src_file, file_date, file_month
WINDOW newest AS (PARTITION BY file_month, CASE WHEN file_month IS NULL THEN src_file END
                  ORDER BY src_file DESC)
