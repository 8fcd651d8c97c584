SELECT c.currency_code, c.first_rate_date_id, count(*) AS trades
FROM (
    SELECT currency_code, min(date_id) FILTER (WHERE currency_rate IS NOT NULL) AS first_rate_date_id
    FROM fact_fx_rates
    WHERE currency_code <> '${base}'
    GROUP BY currency_code
) AS c
JOIN (SELECT DISTINCT ticker_id, currency_code FROM dim_assets) AS a ON a.currency_code = c.currency_code
JOIN fact_transactions AS t ON t.ticker_id = a.ticker_id
JOIN dim_date AS d ON d.date_id = t.date_id
WHERE c.first_rate_date_id IS NULL OR t.date_id < c.first_rate_date_id
GROUP BY c.currency_code, c.first_rate_date_id
