-- The current rows with their reporting date and the lender from both dictionaries.
SELECT r.*, coalesce(file_date, reg_period) AS report_date,
       CASE WHEN leasing = 'SI'
            THEN coalesce(l.entity, 'LEASING ' || coalesce(creditor_name, 'NA'))
            WHEN lien_1 = 'SI' THEN creditor_name ELSE 'NO_INFO' END AS lender
FROM current_registrations r LEFT JOIN first_lessors l ON l.tax_id = creditor_id
