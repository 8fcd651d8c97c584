SELECT date_id, ticker_id, trade_price, amount
FROM fact_transactions
WHERE date_id > CAST(strftime(DATE '${as_of}', '%Y%m%d') AS BIGINT)
