SELECT ticker, asset_name, exchange_code, currency_code, count(*) AS occurrences
FROM dim_assets
GROUP BY ticker, asset_name, exchange_code, currency_code
HAVING count(*) > 1
