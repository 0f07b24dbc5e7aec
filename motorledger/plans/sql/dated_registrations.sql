-- All registrations with their derived key and dates.
SELECT *,
       CASE WHEN regexp_matches(src_file, '^\d\d\.\d\d[1-9]\d\d\d')
            THEN TRY(make_date(src_file[6:9]::INT, src_file[4:5]::INT, src_file[1:2]::INT))
       END AS file_date,
       date_trunc('month', file_date)::DATE AS file_month,
       nullif(regexp_replace(vehicle_id, '[\s\x0B\x85\pZ]', '', 'g'), '') AS vehicle_key,
       CASE WHEN reg_year BETWEEN 1000 AND 9999
            THEN TRY(make_date(reg_year, reg_month, 1)) END AS reg_period,
       CASE WHEN reg_year BETWEEN 1000 AND 9999
            THEN TRY(make_date(reg_year, reg_month, reg_day)) END AS reg_date,
       coalesce(market_class IN ('VP', 'VU'), false) AS in_market,
       coalesce(leasing = 'SI' OR lien_1 = 'SI', false) AS is_financed
FROM registrations
