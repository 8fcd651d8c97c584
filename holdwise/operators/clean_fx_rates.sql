SELECT CAST(strptime(dates, '%Y-%m-%d') AS DATE) AS date, upper(currency_code) AS currency_code,
       avg(rate) AS rate
FROM fx_quotes
GROUP BY 1, 2
