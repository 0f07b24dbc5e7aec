WITH jobs (job_name, finished_in, tables) AS (
    VALUES ('lien_ledger_job', 1, ['lien_ledger', 'consolidated_liens']),
           ('period_audit_job', 2, ['unmapped_creditors', 'brand_by_period', 'lien_extract',
                'recent_dealer_sales', 'vehicle_lender', 'liens_by_family', 'liens_by_dealer']),
           ('daily_market_job', 2, ['brand_daily', 'dealer_daily', 'model_line_daily', 'site_daily',
                'enriched_registrations'])
), sizes AS (
    SELECT table_name, row_count, units FROM daily_market_job
    UNION ALL SELECT table_name, row_count, units FROM period_audit_job
    UNION ALL SELECT table_name, row_count, row_count FROM lien_ledger_job
)
SELECT job_name, table_name, finished_in, coalesce(sum(row_count), 0)::BIGINT AS row_count,
       coalesce(sum(units), 0)::BIGINT AS units
FROM (SELECT job_name, finished_in, unnest(tables) AS table_name FROM jobs)
LEFT JOIN sizes USING (table_name)
GROUP BY ALL
