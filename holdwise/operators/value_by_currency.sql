SELECT s.date_id, a.currency_code,
       sum(s.market_value) AS market_value, sum(s.market_value_base) AS market_value_base
FROM daily_snapshot AS s
JOIN snapshot_assets AS a ON a.ticker_id = s.ticker_id
GROUP BY 1, 2
