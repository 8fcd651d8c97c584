SELECT 'asset_catalog' AS table_name, 'tickers' AS column_name, CAST(tickers AS VARCHAR) AS value, count(*) AS occurrences
FROM asset_catalog WHERE tickers IS NOT NULL GROUP BY tickers HAVING count(*) > 1
UNION ALL
SELECT 'asset_catalog' AS table_name, 'asset_name' AS column_name, CAST(asset_name AS VARCHAR) AS value, count(*) AS occurrences
FROM asset_catalog WHERE asset_name IS NOT NULL GROUP BY asset_name HAVING count(*) > 1
UNION ALL
SELECT 'clean_metadata' AS table_name, 'ticker' AS column_name, CAST(ticker AS VARCHAR) AS value, count(*) AS occurrences
FROM clean_metadata WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1
UNION ALL
SELECT 'clean_metadata' AS table_name, 'asset_name' AS column_name, CAST(asset_name AS VARCHAR) AS value, count(*) AS occurrences
FROM clean_metadata WHERE asset_name IS NOT NULL GROUP BY asset_name HAVING count(*) > 1
UNION ALL
SELECT 'dim_assets' AS table_name, 'ticker_id' AS column_name, CAST(ticker_id AS VARCHAR) AS value, count(*) AS occurrences
FROM dim_assets WHERE ticker_id IS NOT NULL GROUP BY ticker_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_date' AS table_name, 'date_id' AS column_name, CAST(date_id AS VARCHAR) AS value, count(*) AS occurrences
FROM dim_date WHERE date_id IS NOT NULL GROUP BY date_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_date' AS table_name, 'date' AS column_name, CAST(date AS VARCHAR) AS value, count(*) AS occurrences
FROM dim_date WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1
