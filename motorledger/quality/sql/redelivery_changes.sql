WITH pairs AS (
    SELECT src_file AS old_file,
           lead(src_file) OVER (PARTITION BY file_month ORDER BY src_file) AS new_file
    FROM (SELECT DISTINCT src_file, file_month FROM dated_registrations)
    WHERE file_month IS NOT NULL QUALIFY new_file IS NOT NULL
), firsts AS (
    SELECT src_file, vehicle_key, min(src_row) AS src_row
    FROM dated_registrations WHERE vehicle_key IS NOT NULL GROUP BY ALL
), sides AS (
    SELECT * FROM (SELECT pairs.*, vehicle_key, src_row AS old_row
                   FROM pairs JOIN firsts ON src_file = old_file)
    FULL JOIN (SELECT pairs.*, vehicle_key, src_row AS new_row
               FROM pairs JOIN firsts ON src_file = new_file)
    USING (old_file, new_file, vehicle_key)
), cells AS (
    SELECT *
    FROM (SELECT src_row, COLUMNS(* EXCLUDE (src_row, src_file, vehicle_id))::VARCHAR
          FROM registrations)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (src_row))))
), changes AS (
    SELECT old_row, new_row, list(a.name ORDER BY a.name) AS names
    FROM sides
    JOIN cells a ON a.src_row = old_row
    JOIN cells b ON b.src_row = new_row AND b.name = a.name
    WHERE a.cell IS DISTINCT FROM b.cell GROUP BY ALL
)
SELECT old_file, new_file, vehicle_key,
       CASE WHEN old_row IS NULL THEN 'added' WHEN new_row IS NULL THEN 'withdrawn'
            ELSE 'corrected' END AS change_type,
       coalesce(names, []) AS changed_columns, old_row, new_row
FROM sides LEFT JOIN changes USING (old_row, new_row)
WHERE old_row IS NULL OR new_row IS NULL OR names IS NOT NULL
