WITH past AS (SELECT DISTINCT vehicle_key, reg_period, tax_id, true AS known FROM keyed_history),
registry AS (
    SELECT vehicle_key, reg_period, creditor_id AS tax_id, count(file_month) AS monthly
    FROM current_registrations WHERE lien_2 = 'SI' GROUP BY ALL
)
SELECT reg_period, tax_id, count(*) FILTER (known AND monthly >= 0) AS in_both,
       count(*) FILTER (monthly IS NULL) AS history_only,
       count(*) FILTER (known IS NULL) AS registry_only,
       count(*) FILTER (known AND monthly > 0) AS counted_twice
FROM past FULL JOIN registry USING (vehicle_key, reg_period, tax_id)
WHERE vehicle_key IS NOT NULL AND reg_period IS NOT NULL AND tax_id IS NOT NULL
GROUP BY ALL
