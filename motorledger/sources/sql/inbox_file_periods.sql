WITH dated AS (
    SELECT file_id, folder, file_name,
           CASE WHEN regexp_matches(file_name, '^\d\d\.\d\d[1-9]\d\d\d')
                THEN try_strptime(file_name[1:9], '%d.%m%Y')::DATE END AS by_number,
           CASE WHEN regexp_matches(file_name, '^\d\d-[A-Za-z]{3}')
                THEN try_strptime(file_name[1:6] || '-2022', '%d-%b-%Y')::DATE END AS by_name
    FROM inbox_workbooks WHERE feed = 'registrations'
), months AS (
    SELECT file_id, folder, file_name,
           CASE WHEN by_number IS NOT NULL THEN 'numeric'
                WHEN by_name IS NOT NULL THEN 'named' END AS name_layout,
           coalesce(by_number, by_name) AS file_date,
           date_trunc('month', file_date)::DATE AS file_month
    FROM dated
)
SELECT *, file_month IS NOT NULL
          AND file_name = max(file_name) OVER (PARTITION BY folder, file_month) AS is_latest
FROM months
