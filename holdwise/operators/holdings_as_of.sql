SELECT s.ticker_id, a.ticker, a.asset_name, a.exchange_code, a.currency_code,
       s.cumulative_amount AS quantity, p.asset_price AS price,
       s.market_value, s.market_value_base
FROM daily_snapshot AS s
JOIN dim_assets AS a ON a.ticker_id = s.ticker_id
LEFT JOIN fact_asset_prices AS p ON p.ticker_id = s.ticker_id AND p.date_id = s.date_id
WHERE s.date_id = CAST(strftime(DATE '${as_of}', '%Y%m%d') AS BIGINT) AND abs(s.cumulative_amount) >= 1e-9
