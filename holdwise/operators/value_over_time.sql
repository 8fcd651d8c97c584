SELECT d.date_id,
       coalesce(sum(s.market_value_base), 0) AS market_value_base,
       coalesce(sum(s.cumulative_cost_base), 0) AS cumulative_cost_base
FROM dim_date AS d
LEFT JOIN daily_snapshot AS s ON s.date_id = d.date_id
GROUP BY d.date_id
