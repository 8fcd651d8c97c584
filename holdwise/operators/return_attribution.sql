SELECT ticker_id,
       market_value_on_cost_currency - cumulative_cost_base AS asset_earning,
       market_value_base - market_value_on_cost_currency AS fx_earning,
       market_value_base - cumulative_cost_base AS earning
FROM daily_snapshot
WHERE date_id = CAST(strftime(DATE '${as_of}', '%Y%m%d') AS BIGINT)
UNION ALL
SELECT NULL,
       sum(market_value_on_cost_currency - cumulative_cost_base),
       sum(market_value_base - market_value_on_cost_currency),
       sum(market_value_base - cumulative_cost_base)
FROM daily_snapshot
WHERE date_id = CAST(strftime(DATE '${as_of}', '%Y%m%d') AS BIGINT)
