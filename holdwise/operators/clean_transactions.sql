SELECT CAST(strptime(left(replace(trade_date, '.', '-'), 10), '%Y-%m-%d') AS DATE) AS date,
       upper(ticker) AS ticker, trade_price, upper(currency_code) AS currency_code, amount
FROM trade_ledger
