WITH counts AS (
    SELECT upper(dealer) AS dealer, date_trunc('quarter', sale_period)::DATE AS sale_quarter,
           upper(creditor_name) AS lender, count(*) AS units
    FROM first_sales JOIN first_registrations USING (vehicle_key)
    WHERE dealer IS NOT NULL AND sale_period IS NOT NULL AND is_financed
      AND creditor_name IS NOT NULL
    GROUP BY ALL
)
SELECT dealer, sale_quarter, (row_number() OVER (w ORDER BY units DESC, lender))::INT AS place,
       lender, units, units / sum(units) OVER w AS share
FROM counts WINDOW w AS (PARTITION BY dealer, sale_quarter) QUALIFY place <= 3
