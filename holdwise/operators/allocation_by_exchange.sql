SELECT a.exchange_code, count(*) AS assets, sum(s.market_value_base) AS market_value_base,
       sum(s.market_value_base) / nullif(sum(sum(s.market_value_base)) OVER (), 0) AS share
FROM daily_snapshot AS s
JOIN dim_assets AS a ON a.ticker_id = s.ticker_id
WHERE s.date_id = CAST(strftime(DATE '${as_of}', '%Y%m%d') AS BIGINT)
GROUP BY a.exchange_code
