WITH events AS (
    SELECT vehicle_key, reg_period, tax_id FROM keyed_history
    UNION ALL
    SELECT vehicle_key, reg_period, creditor_id FROM current_registrations
    WHERE file_month IS NOT NULL AND lien_2 = 'SI'
), monthly AS (
    SELECT vehicle_key, reg_period, min(tax_id) AS tax_id FROM events
    WHERE vehicle_key IS NOT NULL AND reg_period IS NOT NULL AND tax_id IS NOT NULL GROUP BY ALL
), starts AS (
    SELECT * FROM monthly
    QUALIFY tax_id IS DISTINCT FROM lag(tax_id) OVER (PARTITION BY vehicle_key ORDER BY reg_period)
)
SELECT vehicle_key, (row_number() OVER w)::INT AS spell_no, tax_id, reg_period AS valid_from,
       lead(reg_period) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY vehicle_key ORDER BY reg_period)
