SELECT 'fact_transactions' AS table_name, 'date_id' AS column_name, CAST(date_id AS VARCHAR) AS value, count(*) AS failures
FROM fact_transactions WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL) GROUP BY date_id
UNION ALL
SELECT 'fact_asset_prices' AS table_name, 'date_id' AS column_name, CAST(date_id AS VARCHAR) AS value, count(*) AS failures
FROM fact_asset_prices WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL) GROUP BY date_id
UNION ALL
SELECT 'fact_fx_rates' AS table_name, 'date_id' AS column_name, CAST(date_id AS VARCHAR) AS value, count(*) AS failures
FROM fact_fx_rates WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL) GROUP BY date_id
UNION ALL
SELECT 'fact_transactions' AS table_name, 'ticker_id' AS column_name, CAST(ticker_id AS VARCHAR) AS value, count(*) AS failures
FROM fact_transactions WHERE ticker_id IS NOT NULL AND ticker_id NOT IN (SELECT ticker_id FROM dim_assets WHERE ticker_id IS NOT NULL) GROUP BY ticker_id
UNION ALL
SELECT 'fact_asset_prices' AS table_name, 'ticker_id' AS column_name, CAST(ticker_id AS VARCHAR) AS value, count(*) AS failures
FROM fact_asset_prices WHERE ticker_id IS NOT NULL AND ticker_id NOT IN (SELECT ticker_id FROM dim_assets WHERE ticker_id IS NOT NULL) GROUP BY ticker_id
UNION ALL
SELECT 'fact_fx_rates' AS table_name, 'currency_code' AS column_name, CAST(currency_code AS VARCHAR) AS value, count(*) AS failures
FROM fact_fx_rates WHERE currency_code IS NOT NULL AND currency_code NOT IN (SELECT currency_code FROM dim_assets WHERE currency_code IS NOT NULL) GROUP BY currency_code
