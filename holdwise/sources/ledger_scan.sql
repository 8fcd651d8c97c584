SELECT trade_date, ticker, trade_price, currency_code, amount,
       timezone('UTC', loaded_at) AS loaded_at
FROM trade_ledger
