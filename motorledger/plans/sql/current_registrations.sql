-- The rows that no later file replaces, with their canonical brand and dictionary names.
WITH kept AS (
    SELECT * FROM dated_registrations
    QUALIFY file_month IS NULL OR src_file = max(src_file) OVER (PARTITION BY file_month)
)
SELECT kept.*, coalesce(a.canonical, brand) AS aliased_brand,
       c.entity AS creditor_name, l.entity AS lessor_name
FROM kept
LEFT JOIN first_aliases a ON a.alias_kind = 'brand' AND a.spelling = brand
LEFT JOIN first_creditors c ON c.tax_id = creditor_id
LEFT JOIN first_lessors l ON l.tax_id = lessor_id
