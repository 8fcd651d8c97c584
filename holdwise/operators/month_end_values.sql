SELECT d.date_year, d.date_month, d.date AS month_end, v.market_value_base, v.cumulative_cost_base
FROM (SELECT date_year, date_month, max(date) AS month_end FROM dim_date GROUP BY 1, 2) AS m
JOIN dim_date AS d ON d.date = m.month_end
JOIN value_over_time AS v ON v.date_id = d.date_id
