SELECT date_id, market_value_base, change, net_flow_base, change - net_flow_base AS market_effect
FROM (
    SELECT v.date_id, v.market_value_base,
           v.market_value_base - lag(v.market_value_base) OVER (ORDER BY v.date_id) AS change,
           coalesce(n.net_flow_base, 0) AS net_flow_base
    FROM value_over_time AS v
    LEFT JOIN (
        SELECT date_id, sum(coalesce(daily_cost_base, 0)) AS net_flow_base
        FROM daily_trade_flows GROUP BY date_id
    ) AS n ON n.date_id = v.date_id
)
