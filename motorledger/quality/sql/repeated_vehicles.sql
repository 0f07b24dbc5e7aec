SELECT vehicle_key, count(*) AS row_count, min(src_row) AS first_row,
       count(DISTINCT vehicle_id) AS spellings, count(DISTINCT creditor_id) AS creditor_count,
       min(reg_date) AS first_date, max(reg_date) AS last_date,
       CASE WHEN last_date > first_date THEN 'registered_again'
            WHEN creditor_count > 1 THEN 'creditor_conflict' ELSE 'repeat' END AS repeat_kind
FROM current_registrations WHERE vehicle_key IS NOT NULL
GROUP BY vehicle_key HAVING count(*) > 1
