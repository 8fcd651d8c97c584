SELECT a.ticker_id, a.ticker, coalesce(t.trades, 0) AS trades, t.net_amount
FROM (SELECT DISTINCT ticker_id, ticker FROM dim_assets) AS a
LEFT JOIN (
    SELECT ticker, count(*) AS trades, sum(amount) AS net_amount FROM clean_transactions GROUP BY ticker
) AS t ON t.ticker = a.ticker
WHERE a.ticker_id NOT IN (SELECT ticker_id FROM fact_asset_prices WHERE asset_price IS NOT NULL)
