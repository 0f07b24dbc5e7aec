WITH entries AS (
    SELECT 'creditors' AS dictionary, d.tax_id, d.entity, f.entity AS used_name
    FROM creditors d JOIN first_creditors f ON f.tax_id = d.tax_id
    UNION ALL
    SELECT 'lessors', d.tax_id, d.entity, f.entity
    FROM lessors d JOIN first_lessors f ON f.tax_id = d.tax_id
), uses AS (
    SELECT 'creditors' AS dictionary, creditor_id AS tax_id, count(*) AS n
    FROM current_registrations GROUP BY 2
    UNION ALL
    SELECT 'lessors', lessor_id, count(*) FROM current_registrations GROUP BY 2
)
SELECT dictionary, tax_id, used_name,
       coalesce(list(DISTINCT entity ORDER BY entity)
                FILTER (entity IS NOT NULL AND entity IS DISTINCT FROM used_name), [])
           AS shadowed_names,
       count(*) AS row_count, coalesce(n, 0) AS units
FROM entries LEFT JOIN uses USING (dictionary, tax_id)
GROUP BY ALL HAVING bool_or(entity IS DISTINCT FROM used_name)
