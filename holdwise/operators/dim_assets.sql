SELECT DISTINCT CAST(('0x' || left(md5(p.ticker), 15)) AS BIGINT) AS ticker_id,
       p.ticker, m.asset_name, m.exchange_code, p.currency_code
FROM (SELECT DISTINCT ticker, currency_code FROM clean_transactions WHERE ticker IS NOT NULL) AS p
JOIN clean_metadata AS m ON m.ticker = p.ticker
