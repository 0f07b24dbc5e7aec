-- How often a vehicle went from one tax id to the next; a first lien has no previous id.
WITH monthly AS (
    SELECT vehicle_key, reg_period, min(tax_id) AS holder FROM keyed_history
    WHERE vehicle_key IS NOT NULL AND reg_period IS NOT NULL AND tax_id IS NOT NULL GROUP BY ALL
)
SELECT previous, holder, count(*) AS liens
FROM (SELECT lag(holder) OVER (PARTITION BY vehicle_key ORDER BY reg_period) AS previous, holder
      FROM monthly)
GROUP BY ALL
