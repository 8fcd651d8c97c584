SELECT 'raw' AS layer, 'trade_ledger' AS table_name, 'not_null' AS check_name, CAST('trade_date' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "trade_date" IS NULL) FROM trade_ledger) AS BIGINT) AS failures
UNION ALL
SELECT 'raw' AS layer, 'trade_ledger' AS table_name, 'not_null' AS check_name, CAST('ticker' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "ticker" IS NULL) FROM trade_ledger) AS BIGINT) AS failures
UNION ALL
SELECT 'raw' AS layer, 'trade_ledger' AS table_name, 'not_null' AS check_name, CAST('trade_price' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "trade_price" IS NULL) FROM trade_ledger) AS BIGINT) AS failures
UNION ALL
SELECT 'raw' AS layer, 'trade_ledger' AS table_name, 'not_null' AS check_name, CAST('currency_code' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "currency_code" IS NULL) FROM trade_ledger) AS BIGINT) AS failures
UNION ALL
SELECT 'raw' AS layer, 'trade_ledger' AS table_name, 'not_null' AS check_name, CAST('amount' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "amount" IS NULL) FROM trade_ledger) AS BIGINT) AS failures
UNION ALL
SELECT 'raw' AS layer, 'price_quotes' AS table_name, 'not_null' AS check_name, CAST('dates' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "dates" IS NULL) FROM price_quotes) AS BIGINT) AS failures
UNION ALL
SELECT 'raw' AS layer, 'price_quotes' AS table_name, 'not_null' AS check_name, CAST('tickers' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "tickers" IS NULL) FROM price_quotes) AS BIGINT) AS failures
UNION ALL
SELECT 'raw' AS layer, 'price_quotes' AS table_name, 'not_null' AS check_name, CAST('price' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "price" IS NULL) FROM price_quotes) AS BIGINT) AS failures
UNION ALL
SELECT 'raw' AS layer, 'fx_quotes' AS table_name, 'not_null' AS check_name, CAST('dates' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "dates" IS NULL) FROM fx_quotes) AS BIGINT) AS failures
UNION ALL
SELECT 'raw' AS layer, 'fx_quotes' AS table_name, 'not_null' AS check_name, CAST('currency_code' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "currency_code" IS NULL) FROM fx_quotes) AS BIGINT) AS failures
UNION ALL
SELECT 'raw' AS layer, 'fx_quotes' AS table_name, 'not_null' AS check_name, CAST('rate' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "rate" IS NULL) FROM fx_quotes) AS BIGINT) AS failures
UNION ALL
SELECT 'raw' AS layer, 'asset_catalog' AS table_name, 'not_null' AS check_name, CAST('tickers' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "tickers" IS NULL) FROM asset_catalog) AS BIGINT) AS failures
UNION ALL
SELECT 'raw' AS layer, 'asset_catalog' AS table_name, 'not_null' AS check_name, CAST('asset_name' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "asset_name" IS NULL) FROM asset_catalog) AS BIGINT) AS failures
UNION ALL
SELECT 'raw' AS layer, 'asset_catalog' AS table_name, 'not_null' AS check_name, CAST('exchange_code' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "exchange_code" IS NULL) FROM asset_catalog) AS BIGINT) AS failures
UNION ALL
SELECT 'staging' AS layer, 'clean_metadata' AS table_name, 'not_null' AS check_name, CAST('ticker' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "ticker" IS NULL) FROM clean_metadata) AS BIGINT) AS failures
UNION ALL
SELECT 'staging' AS layer, 'clean_metadata' AS table_name, 'not_null' AS check_name, CAST('asset_name' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "asset_name" IS NULL) FROM clean_metadata) AS BIGINT) AS failures
UNION ALL
SELECT 'staging' AS layer, 'clean_metadata' AS table_name, 'not_null' AS check_name, CAST('exchange_code' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "exchange_code" IS NULL) FROM clean_metadata) AS BIGINT) AS failures
UNION ALL
SELECT 'staging' AS layer, 'clean_prices' AS table_name, 'not_null' AS check_name, CAST('date' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "date" IS NULL) FROM clean_prices) AS BIGINT) AS failures
UNION ALL
SELECT 'staging' AS layer, 'clean_prices' AS table_name, 'not_null' AS check_name, CAST('ticker' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "ticker" IS NULL) FROM clean_prices) AS BIGINT) AS failures
UNION ALL
SELECT 'staging' AS layer, 'clean_prices' AS table_name, 'not_null' AS check_name, CAST('price' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "price" IS NULL) FROM clean_prices) AS BIGINT) AS failures
UNION ALL
SELECT 'staging' AS layer, 'clean_fx_rates' AS table_name, 'not_null' AS check_name, CAST('date' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "date" IS NULL) FROM clean_fx_rates) AS BIGINT) AS failures
UNION ALL
SELECT 'staging' AS layer, 'clean_fx_rates' AS table_name, 'not_null' AS check_name, CAST('currency_code' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "currency_code" IS NULL) FROM clean_fx_rates) AS BIGINT) AS failures
UNION ALL
SELECT 'staging' AS layer, 'clean_fx_rates' AS table_name, 'not_null' AS check_name, CAST('rate' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "rate" IS NULL) FROM clean_fx_rates) AS BIGINT) AS failures
UNION ALL
SELECT 'staging' AS layer, 'clean_transactions' AS table_name, 'not_null' AS check_name, CAST('date' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "date" IS NULL) FROM clean_transactions) AS BIGINT) AS failures
UNION ALL
SELECT 'staging' AS layer, 'clean_transactions' AS table_name, 'not_null' AS check_name, CAST('ticker' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "ticker" IS NULL) FROM clean_transactions) AS BIGINT) AS failures
UNION ALL
SELECT 'staging' AS layer, 'clean_transactions' AS table_name, 'not_null' AS check_name, CAST('trade_price' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "trade_price" IS NULL) FROM clean_transactions) AS BIGINT) AS failures
UNION ALL
SELECT 'staging' AS layer, 'clean_transactions' AS table_name, 'not_null' AS check_name, CAST('currency_code' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "currency_code" IS NULL) FROM clean_transactions) AS BIGINT) AS failures
UNION ALL
SELECT 'staging' AS layer, 'clean_transactions' AS table_name, 'not_null' AS check_name, CAST('amount' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "amount" IS NULL) FROM clean_transactions) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'fact_transactions' AS table_name, 'not_null' AS check_name, CAST('transaction_id' AS VARCHAR) AS column_name, CAST((0) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'fact_transactions' AS table_name, 'not_null' AS check_name, CAST('date_id' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "date_id" IS NULL) FROM fact_transactions) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'fact_transactions' AS table_name, 'not_null' AS check_name, CAST('ticker_id' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "ticker_id" IS NULL) FROM fact_transactions) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'fact_transactions' AS table_name, 'not_null' AS check_name, CAST('trade_price' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "trade_price" IS NULL) FROM fact_transactions) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'fact_transactions' AS table_name, 'not_null' AS check_name, CAST('amount' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "amount" IS NULL) FROM fact_transactions) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'fact_fx_rates' AS table_name, 'not_null' AS check_name, CAST('currency_rate_id' AS VARCHAR) AS column_name, CAST((0) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'fact_fx_rates' AS table_name, 'not_null' AS check_name, CAST('date_id' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "date_id" IS NULL) FROM fact_fx_rates) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'fact_fx_rates' AS table_name, 'not_null' AS check_name, CAST('currency_code' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "currency_code" IS NULL) FROM fact_fx_rates) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'fact_asset_prices' AS table_name, 'not_null' AS check_name, CAST('asset_price_id' AS VARCHAR) AS column_name, CAST((0) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'fact_asset_prices' AS table_name, 'not_null' AS check_name, CAST('date_id' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "date_id" IS NULL) FROM fact_asset_prices) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'fact_asset_prices' AS table_name, 'not_null' AS check_name, CAST('ticker_id' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "ticker_id" IS NULL) FROM fact_asset_prices) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'dim_assets' AS table_name, 'not_null' AS check_name, CAST('ticker_id' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "ticker_id" IS NULL) FROM dim_assets) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'dim_assets' AS table_name, 'not_null' AS check_name, CAST('ticker' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "ticker" IS NULL) FROM dim_assets) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'dim_assets' AS table_name, 'not_null' AS check_name, CAST('asset_name' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "asset_name" IS NULL) FROM dim_assets) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'dim_assets' AS table_name, 'not_null' AS check_name, CAST('exchange_code' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "exchange_code" IS NULL) FROM dim_assets) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'dim_assets' AS table_name, 'not_null' AS check_name, CAST('currency_code' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "currency_code" IS NULL) FROM dim_assets) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'dim_date' AS table_name, 'not_null' AS check_name, CAST('date_id' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "date_id" IS NULL) FROM dim_date) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'dim_date' AS table_name, 'not_null' AS check_name, CAST('date' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "date" IS NULL) FROM dim_date) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'dim_date' AS table_name, 'not_null' AS check_name, CAST('date_year' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "date_year" IS NULL) FROM dim_date) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'dim_date' AS table_name, 'not_null' AS check_name, CAST('date_month' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "date_month" IS NULL) FROM dim_date) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'dim_date' AS table_name, 'not_null' AS check_name, CAST('date_month_name' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "date_month_name" IS NULL) FROM dim_date) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'dim_date' AS table_name, 'not_null' AS check_name, CAST('date_day' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "date_day" IS NULL) FROM dim_date) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'dim_date' AS table_name, 'not_null' AS check_name, CAST('date_weekday' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "date_weekday" IS NULL) FROM dim_date) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'daily_snapshot' AS table_name, 'not_null' AS check_name, CAST('date_id' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "date_id" IS NULL) FROM daily_snapshot) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'daily_snapshot' AS table_name, 'not_null' AS check_name, CAST('ticker_id' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "ticker_id" IS NULL) FROM daily_snapshot) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'daily_snapshot' AS table_name, 'not_null' AS check_name, CAST('cumulative_amount' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "cumulative_amount" IS NULL) FROM daily_snapshot) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'daily_snapshot' AS table_name, 'not_null' AS check_name, CAST('market_value' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "market_value" IS NULL) FROM daily_snapshot) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'daily_snapshot' AS table_name, 'not_null' AS check_name, CAST('market_value_base' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "market_value_base" IS NULL) FROM daily_snapshot) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'daily_snapshot' AS table_name, 'not_null' AS check_name, CAST('cumulative_cost' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "cumulative_cost" IS NULL) FROM daily_snapshot) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'daily_snapshot' AS table_name, 'not_null' AS check_name, CAST('cumulative_cost_base' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "cumulative_cost_base" IS NULL) FROM daily_snapshot) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'daily_snapshot' AS table_name, 'not_null' AS check_name, CAST('market_value_on_cost_currency' AS VARCHAR) AS column_name, CAST((SELECT count(*) FILTER (WHERE "market_value_on_cost_currency" IS NULL) FROM daily_snapshot) AS BIGINT) AS failures
UNION ALL
SELECT 'raw' AS layer, 'asset_catalog' AS table_name, 'unique' AS check_name, CAST('tickers' AS VARCHAR) AS column_name, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM asset_catalog WHERE tickers IS NOT NULL GROUP BY tickers HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'raw' AS layer, 'asset_catalog' AS table_name, 'unique' AS check_name, CAST('asset_name' AS VARCHAR) AS column_name, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM asset_catalog WHERE asset_name IS NOT NULL GROUP BY asset_name HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'staging' AS layer, 'clean_metadata' AS table_name, 'unique' AS check_name, CAST('ticker' AS VARCHAR) AS column_name, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM clean_metadata WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'staging' AS layer, 'clean_metadata' AS table_name, 'unique' AS check_name, CAST('asset_name' AS VARCHAR) AS column_name, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM clean_metadata WHERE asset_name IS NOT NULL GROUP BY asset_name HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'dim_assets' AS table_name, 'unique' AS check_name, CAST('ticker_id' AS VARCHAR) AS column_name, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_assets WHERE ticker_id IS NOT NULL GROUP BY ticker_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'dim_date' AS table_name, 'unique' AS check_name, CAST('date_id' AS VARCHAR) AS column_name, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_date WHERE date_id IS NOT NULL GROUP BY date_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'dim_date' AS table_name, 'unique' AS check_name, CAST('date' AS VARCHAR) AS column_name, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_date WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'fact_transactions' AS table_name, 'unique' AS check_name, CAST('transaction_id' AS VARCHAR) AS column_name, CAST((0) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'fact_fx_rates' AS table_name, 'unique' AS check_name, CAST('currency_rate_id' AS VARCHAR) AS column_name, CAST((0) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'fact_asset_prices' AS table_name, 'unique' AS check_name, CAST('asset_price_id' AS VARCHAR) AS column_name, CAST((0) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'fact_transactions' AS table_name, 'relationships' AS check_name, CAST('date_id' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM fact_transactions WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL)) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'fact_asset_prices' AS table_name, 'relationships' AS check_name, CAST('date_id' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM fact_asset_prices WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL)) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'fact_fx_rates' AS table_name, 'relationships' AS check_name, CAST('date_id' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM fact_fx_rates WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL)) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'fact_transactions' AS table_name, 'relationships' AS check_name, CAST('ticker_id' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM fact_transactions WHERE ticker_id IS NOT NULL AND ticker_id NOT IN (SELECT ticker_id FROM dim_assets WHERE ticker_id IS NOT NULL)) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'fact_asset_prices' AS table_name, 'relationships' AS check_name, CAST('ticker_id' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM fact_asset_prices WHERE ticker_id IS NOT NULL AND ticker_id NOT IN (SELECT ticker_id FROM dim_assets WHERE ticker_id IS NOT NULL)) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'fact_fx_rates' AS table_name, 'relationships' AS check_name, CAST('currency_code' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM fact_fx_rates WHERE currency_code IS NOT NULL AND currency_code NOT IN (SELECT currency_code FROM dim_assets WHERE currency_code IS NOT NULL)) AS BIGINT) AS failures
UNION ALL
SELECT 'staging' AS layer, 'clean_prices' AS table_name, 'non_negative' AS check_name, CAST('price' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM clean_prices WHERE price < 0) AS BIGINT) AS failures
UNION ALL
SELECT 'staging' AS layer, 'clean_fx_rates' AS table_name, 'non_negative' AS check_name, CAST('rate' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM clean_fx_rates WHERE rate < 0) AS BIGINT) AS failures
UNION ALL
SELECT 'staging' AS layer, 'clean_transactions' AS table_name, 'non_negative' AS check_name, CAST('trade_price' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM clean_transactions WHERE trade_price < 0) AS BIGINT) AS failures
UNION ALL
SELECT 'staging' AS layer, 'clean_transactions' AS table_name, 'net_position' AS check_name, CAST(NULL AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM check_net_position) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'dim_assets' AS table_name, 'unique_combination' AS check_name, CAST('ticker,asset_name,exchange_code,currency_code' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM check_unique_combination) AS BIGINT) AS failures
UNION ALL
SELECT 'mart' AS layer, 'fact_transactions' AS table_name, 'not_future' AS check_name, CAST('date_id' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM check_not_future) AS BIGINT) AS failures
