SELECT t.table_name, t.row_count,
       (SELECT sum(failures) FROM quality_report) = 0
       AND NOT EXISTS (SELECT 1 FROM duplicate_price_days) AS published
FROM (
    SELECT 'dim_assets' AS table_name, count(*) AS row_count FROM dim_assets
    UNION ALL SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
    UNION ALL SELECT 'fact_transactions' AS table_name, count(*) AS row_count FROM fact_transactions
    UNION ALL SELECT 'fact_asset_prices' AS table_name, count(*) AS row_count FROM fact_asset_prices
    UNION ALL SELECT 'fact_fx_rates' AS table_name, count(*) AS row_count FROM fact_fx_rates
    UNION ALL SELECT 'daily_snapshot' AS table_name, count(*) AS row_count FROM daily_snapshot
) AS t
