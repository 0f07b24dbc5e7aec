-- The market's current rows with their financing labels.
SELECT *,
       CASE WHEN leasing = 'SI' THEN 'LEASING ' || coalesce(creditor_name, 'NA')
            WHEN lien_1 = 'SI' THEN creditor_name ELSE 'NO_INFO' END AS lender,
       CASE WHEN leasing = 'SI' THEN 'LEASING '
            WHEN lien_1 = 'SI' THEN 'NO LEASING ' ELSE 'NO PRENDA' END AS finance_type,
       CASE WHEN is_financed THEN 'SI' ELSE 'NO' END AS financed
FROM current_registrations WHERE in_market
