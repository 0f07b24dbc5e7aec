-- What each dealer's workbooks must hold, sheet by sheet.
SELECT upper(dealer) AS dealer, 'detail' AS sheet_name, count(*) AS data_rows, count(*) AS units,
       min(src_row) AS first_row, max(src_row) AS last_row
FROM dealer_sales GROUP BY 1
UNION ALL
SELECT upper(dealer), 'counts', count(DISTINCT (sale_year, sale_month, upper(showroom))), count(*),
       NULL, NULL
FROM dealer_sales GROUP BY 1
