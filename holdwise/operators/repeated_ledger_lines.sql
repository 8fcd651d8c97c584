SELECT trade_date, ticker, trade_price, currency_code, amount, count(*) AS occurrences
FROM trade_ledger
GROUP BY trade_date, ticker, trade_price, currency_code, amount
HAVING count(*) > 1
