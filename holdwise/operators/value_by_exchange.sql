SELECT s.date_id, a.exchange_code, coalesce(sum(s.market_value_base), 0) AS market_value_base
FROM daily_snapshot AS s
JOIN (SELECT DISTINCT ticker_id, exchange_code FROM dim_assets) AS a ON a.ticker_id = s.ticker_id
GROUP BY 1, 2
