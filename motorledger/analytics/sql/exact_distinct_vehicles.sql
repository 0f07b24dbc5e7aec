-- The counts that the stored summaries estimate.
WITH yearly AS (
    SELECT upper(entity) AS entity, reg_year, vehicle_key, count(*) AS n FROM keyed_history
    WHERE vehicle_key IS NOT NULL AND reg_year IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, reg_year = min(reg_year) OVER (PARTITION BY entity, vehicle_key) AS is_new FROM yearly
)
SELECT entity, reg_year, sum(n)::BIGINT AS liens, count(*) AS vehicles,
       (sum(count(*) FILTER (is_new)) OVER (PARTITION BY entity ORDER BY reg_year))::BIGINT
           AS vehicles_to_date
FROM marked GROUP BY entity, reg_year
