-- The layout of the inputs changes no result.
SELECT * FROM daily_market_job
