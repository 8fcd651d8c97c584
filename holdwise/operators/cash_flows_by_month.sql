SELECT d.date_year, d.date_month, t.ticker_id,
       coalesce(sum(CASE WHEN t.amount > 0 THEN t.trade_price * t.amount END), 0) AS bought_cost,
       coalesce(sum(CASE WHEN t.amount < 0 THEN -(t.trade_price * t.amount) END), 0) AS sold_proceeds,
       coalesce(sum(CASE WHEN t.amount > 0 THEN t.trade_price * t.amount / r.currency_rate END), 0) AS bought_cost_base,
       coalesce(sum(CASE WHEN t.amount < 0 THEN -(t.trade_price * t.amount / r.currency_rate) END), 0) AS sold_proceeds_base
FROM fact_transactions AS t
JOIN snapshot_assets AS a ON a.ticker_id = t.ticker_id
JOIN dim_date AS d ON d.date_id = t.date_id
LEFT JOIN ${rates} AS r ON r.date_id = t.date_id AND r.currency_code = a.currency_code
GROUP BY 1, 2, 3
