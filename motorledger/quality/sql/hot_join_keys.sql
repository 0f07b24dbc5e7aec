WITH keys AS (
    SELECT unnest(['vehicle_key', 'creditor_id', 'lessor_id', 'brand']) AS join_key,
           unnest([vehicle_key, creditor_id::VARCHAR, lessor_id::VARCHAR, brand]) AS key_value
    FROM current_registrations
), counts AS (
    SELECT join_key, key_value, count(*) AS units, sum(count(*)) OVER (PARTITION BY join_key) AS total
    FROM keys GROUP BY join_key, key_value
)
SELECT join_key, key_value, units, units / total AS share FROM counts WHERE 100 * units >= total
