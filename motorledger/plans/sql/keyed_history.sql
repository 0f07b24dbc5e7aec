-- All past liens with their derived key and period.
SELECT *,
       nullif(regexp_replace(vehicle_id, '[\s\x0B\x85\pZ]', '', 'g'), '') AS vehicle_key,
       CASE WHEN reg_year BETWEEN 1000 AND 9999
            THEN TRY(make_date(reg_year, reg_month, 1)) END AS reg_period
FROM lien_history
