-- What the monthly dashboard workbooks must hold, sheet by sheet.
WITH lines AS (
    SELECT 1 AS tab, reg_date, finance_type, units FROM brand_daily
    UNION ALL SELECT 2, reg_date, finance_type, units FROM dealer_daily
    UNION ALL SELECT 3, reg_date, finance_type, units FROM model_line_daily
    UNION ALL SELECT 4, reg_date, finance_type, units FROM site_daily
    UNION ALL SELECT unnest([3, 4]), reg_date, NULL, NULL FROM brand_daily
)
SELECT date_trunc('month', reg_date)::DATE AS date_month,
       ['mysheet', 'conces', 'linea', 'dealer'][tab] AS sheet_name, tab AS sheet_no,
       count(lines.units) AS data_rows, coalesce(sum(lines.units), 0)::BIGINT AS units,
       coalesce(sum(lines.units) FILTER (finance_type = 'LEASING '), 0)::BIGINT AS lease_units
FROM lines GROUP BY ALL
