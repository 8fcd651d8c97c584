SELECT 'trade_ledger' AS table_name, 'trade_date' AS column_name, count(*) FILTER (WHERE "trade_date" IS NULL) AS failures FROM trade_ledger
UNION ALL
SELECT 'trade_ledger' AS table_name, 'ticker' AS column_name, count(*) FILTER (WHERE "ticker" IS NULL) AS failures FROM trade_ledger
UNION ALL
SELECT 'trade_ledger' AS table_name, 'trade_price' AS column_name, count(*) FILTER (WHERE "trade_price" IS NULL) AS failures FROM trade_ledger
UNION ALL
SELECT 'trade_ledger' AS table_name, 'currency_code' AS column_name, count(*) FILTER (WHERE "currency_code" IS NULL) AS failures FROM trade_ledger
UNION ALL
SELECT 'trade_ledger' AS table_name, 'amount' AS column_name, count(*) FILTER (WHERE "amount" IS NULL) AS failures FROM trade_ledger
UNION ALL
SELECT 'price_quotes' AS table_name, 'dates' AS column_name, count(*) FILTER (WHERE "dates" IS NULL) AS failures FROM price_quotes
UNION ALL
SELECT 'price_quotes' AS table_name, 'tickers' AS column_name, count(*) FILTER (WHERE "tickers" IS NULL) AS failures FROM price_quotes
UNION ALL
SELECT 'price_quotes' AS table_name, 'price' AS column_name, count(*) FILTER (WHERE "price" IS NULL) AS failures FROM price_quotes
UNION ALL
SELECT 'fx_quotes' AS table_name, 'dates' AS column_name, count(*) FILTER (WHERE "dates" IS NULL) AS failures FROM fx_quotes
UNION ALL
SELECT 'fx_quotes' AS table_name, 'currency_code' AS column_name, count(*) FILTER (WHERE "currency_code" IS NULL) AS failures FROM fx_quotes
UNION ALL
SELECT 'fx_quotes' AS table_name, 'rate' AS column_name, count(*) FILTER (WHERE "rate" IS NULL) AS failures FROM fx_quotes
UNION ALL
SELECT 'asset_catalog' AS table_name, 'tickers' AS column_name, count(*) FILTER (WHERE "tickers" IS NULL) AS failures FROM asset_catalog
UNION ALL
SELECT 'asset_catalog' AS table_name, 'asset_name' AS column_name, count(*) FILTER (WHERE "asset_name" IS NULL) AS failures FROM asset_catalog
UNION ALL
SELECT 'asset_catalog' AS table_name, 'exchange_code' AS column_name, count(*) FILTER (WHERE "exchange_code" IS NULL) AS failures FROM asset_catalog
