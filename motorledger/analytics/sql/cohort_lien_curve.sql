WITH steps AS (
    SELECT *, (sale_period + to_months(months_after))::DATE AS until
    FROM (SELECT vehicle_key, sale_period, unnest(range(7))::INT AS months_after FROM first_sales)
)
SELECT sale_period, months_after, count(DISTINCT s.vehicle_key) AS cohort_size,
       count(DISTINCT r.vehicle_key) AS registered,
       count(DISTINCT r.vehicle_key) FILTER (lien_1 = 'SI') AS with_lien,
       with_lien / cohort_size AS lien_rate
FROM steps s
LEFT JOIN current_registrations r ON r.vehicle_key = s.vehicle_key AND reg_period <= until
WHERE until <= DATE '2022-06-15'
GROUP BY sale_period, months_after
