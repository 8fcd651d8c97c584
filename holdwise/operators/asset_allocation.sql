SELECT s.ticker_id, a.ticker, a.asset_name, s.market_value_base,
       s.market_value_base - s.cumulative_cost_base AS earning,
       s.market_value_base / nullif(sum(s.market_value_base) OVER (), 0) AS share
FROM daily_snapshot AS s
JOIN dim_assets AS a ON a.ticker_id = s.ticker_id
WHERE s.date_id = CAST(strftime(DATE '${as_of}', '%Y%m%d') AS BIGINT)
