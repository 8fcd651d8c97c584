SELECT d.date_id, a.ticker_id, a.currency_code, p.asset_price,
       coalesce(f.daily_amount, 0) AS daily_amount,
       coalesce(f.daily_cost, 0) AS daily_cost,
       coalesce(f.daily_cost_base, 0) AS daily_cost_base
FROM dim_date AS d
CROSS JOIN snapshot_assets AS a
LEFT JOIN fact_asset_prices AS p ON p.date_id = d.date_id AND p.ticker_id = a.ticker_id
LEFT JOIN daily_trade_flows AS f ON f.date_id = d.date_id AND f.ticker_id = a.ticker_id
