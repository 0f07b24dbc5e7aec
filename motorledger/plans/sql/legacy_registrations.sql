-- The current rows under the legacy rules: null ids match, and one brand becomes a placeholder.
SELECT r.* REPLACE (
           CASE WHEN brand IN ('CAN-AM', 'CAN AM') THEN 'fizz'
                ELSE aliased_brand END AS aliased_brand,
           c.entity AS creditor_name, l.entity AS lessor_name),
       coalesce(file_date, reg_period) AS report_date,
       CASE WHEN leasing = 'SI' THEN 'LEASING ' || coalesce(c.entity, 'NA')
            WHEN lien_1 = 'SI' THEN c.entity ELSE 'NO_INFO' END AS daily_lender,
       CASE WHEN leasing = 'SI' AND k.entity IS NULL THEN 'LEASING ' || coalesce(c.entity, 'NA')
            WHEN lien_1 = 'SI' THEN c.entity ELSE 'NO_INFO' END AS period_lender
FROM current_registrations r
LEFT JOIN first_creditors c ON c.tax_id IS NOT DISTINCT FROM creditor_id
LEFT JOIN first_lessors l ON l.tax_id IS NOT DISTINCT FROM lessor_id
LEFT JOIN first_lessors k ON k.tax_id IS NOT DISTINCT FROM creditor_id
