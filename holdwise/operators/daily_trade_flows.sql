SELECT t.date_id, t.ticker_id,
       sum(t.amount) AS daily_amount,
       sum(t.trade_price * t.amount) AS daily_cost,
       sum(t.trade_price * t.amount / r.currency_rate) AS daily_cost_base
FROM fact_transactions AS t
JOIN snapshot_assets AS a ON a.ticker_id = t.ticker_id
JOIN dim_date AS d ON d.date_id = t.date_id
LEFT JOIN ${rates} AS r ON r.date_id = t.date_id AND r.currency_code = a.currency_code
GROUP BY 1, 2
