SELECT coalesce(o.tickers, n.tickers) AS tickers,
       CASE WHEN o.tickers IS NULL THEN 'added'
            WHEN n.tickers IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       o.asset_name AS old_asset_name, n.asset_name AS new_asset_name,
       o.exchange_code AS old_exchange_code, n.exchange_code AS new_exchange_code
FROM asset_catalog AS o
FULL OUTER JOIN metadata_payloads AS n ON n.tickers = o.tickers
WHERE o.tickers IS NULL OR n.tickers IS NULL
   OR o.asset_name IS DISTINCT FROM n.asset_name
   OR o.exchange_code IS DISTINCT FROM n.exchange_code
