SELECT g.date_id, g.ticker_id,
       sum(g.daily_amount) OVER w AS cumulative_amount,
       coalesce(sum(g.daily_amount) OVER w * g.asset_price, 0) AS market_value,
       coalesce(sum(g.daily_amount) OVER w * g.asset_price / r.currency_rate, 0) AS market_value_base,
       sum(g.daily_cost) OVER w AS cumulative_cost,
       sum(g.daily_cost_base) OVER w AS cumulative_cost_base
FROM position_grid AS g
LEFT JOIN ${rates} AS r ON r.date_id = g.date_id AND r.currency_code = g.currency_code
WINDOW w AS (PARTITION BY g.ticker_id ORDER BY g.date_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
