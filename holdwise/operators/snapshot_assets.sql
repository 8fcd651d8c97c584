SELECT ticker_id, any_value(ticker) AS ticker, any_value(currency_code) AS currency_code
FROM dim_assets
GROUP BY ticker_id
HAVING count(*) = 1
