WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY src_file, column_name, cell) AS copies
    FROM (SELECT COLUMNS(* EXCLUDE (src_row))::VARCHAR FROM registrations)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (src_file))))
)
SELECT src_file, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (regexp_full_match(cell, '[\s\x0B\x85\pZ]*')) AS blank_count,
       count(DISTINCT cell) AS distinct_count, max(length(cell))::INT AS max_length,
       first(cell ORDER BY copies DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       coalesce(max(copies) FILTER (cell IS NOT NULL), 0) AS top_count
FROM cells GROUP BY ALL
