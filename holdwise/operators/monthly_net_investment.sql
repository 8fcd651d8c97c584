SELECT m.date_year, m.date_month,
       coalesce(f.trades_cost_base, 0) AS trades_cost_base,
       coalesce(f.quantity_net, 0) AS quantity_net,
       coalesce(f.assets_traded, 0) AS assets_traded
FROM (SELECT DISTINCT date_year, date_month FROM dim_date) AS m
LEFT JOIN (
    SELECT d.date_year, d.date_month,
           sum(coalesce(t.daily_cost_base, 0)) AS trades_cost_base,
           sum(t.daily_amount) AS quantity_net,
           count(DISTINCT t.ticker_id) AS assets_traded
    FROM daily_trade_flows AS t
    JOIN dim_date AS d ON d.date_id = t.date_id
    GROUP BY 1, 2
) AS f ON f.date_year = m.date_year AND f.date_month = m.date_month
