SELECT 'clean_prices' AS table_name, date, ticker AS code, price AS value FROM clean_prices WHERE price < 0
UNION ALL
SELECT 'clean_fx_rates', date, currency_code, rate FROM clean_fx_rates WHERE rate < 0
UNION ALL
SELECT 'clean_transactions', date, ticker, trade_price FROM clean_transactions WHERE trade_price < 0
