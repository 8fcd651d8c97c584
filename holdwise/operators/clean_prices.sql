SELECT DISTINCT CAST(strptime(left(dates, 10), '%Y-%m-%d') AS DATE) AS date,
       upper(tickers) AS ticker, price
FROM price_quotes
