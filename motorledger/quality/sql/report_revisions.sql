WITH files AS (SELECT DISTINCT src_file, file_date, file_month FROM dated_registrations),
days AS (SELECT DISTINCT file_date AS known_on FROM files WHERE file_date IS NOT NULL),
views AS (
    SELECT known_on, src_file FROM days JOIN files ON file_date IS NULL OR file_date <= known_on
    QUALIFY file_month IS NULL OR src_file = max(src_file) OVER (PARTITION BY known_on, file_month)
), counts AS (
    SELECT known_on, reg_period, count(*) AS units, count(*) FILTER (is_financed) AS financed
    FROM views JOIN dated_registrations USING (src_file)
    WHERE in_market AND reg_period IS NOT NULL GROUP BY ALL
), filled AS (
    SELECT known_on, reg_period, coalesce(units, 0) AS units,
           coalesce(financed, 0) AS financed_units
    FROM days
    JOIN (SELECT reg_period, min(known_on) AS since FROM counts GROUP BY ALL) ON known_on >= since
    LEFT JOIN counts USING (known_on, reg_period)
)
SELECT *, units - lag(units, 1, 0) OVER (PARTITION BY reg_period ORDER BY known_on) AS revision
FROM filled
