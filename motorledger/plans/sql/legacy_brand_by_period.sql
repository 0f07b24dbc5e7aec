SELECT report_date, aliased_brand AS brand, upper(sales_zone) AS sales_zone, model_family,
       period_lender AS lender, lien_1, market_class, count(*) AS units
FROM legacy_registrations GROUP BY ALL
