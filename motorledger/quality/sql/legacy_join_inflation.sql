WITH weights AS (
    SELECT r.src_row, aliased_brand, reg_period, r.vehicle_id, count(*) AS weight
    FROM classified_registrations r
    LEFT JOIN recent_dealer_sales s ON s.vehicle_id IS NOT DISTINCT FROM r.vehicle_id
    GROUP BY ALL
)
SELECT aliased_brand AS brand, reg_period, count(*) AS units, sum(weight)::BIGINT AS legacy_units,
       coalesce(sum(weight - 1) FILTER (vehicle_id IS NULL), 0)::BIGINT AS extra_from_nulls,
       coalesce(sum(weight - 1) FILTER (vehicle_id IS NOT NULL), 0)::BIGINT AS extra_from_repeats
FROM weights GROUP BY ALL
