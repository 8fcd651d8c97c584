SELECT a.ticker_id, p.last_quote_date,
       CAST(DATE '${as_of}' - p.last_quote_date AS INTEGER) AS days_stale
FROM (SELECT DISTINCT ticker_id, ticker FROM dim_assets) AS a
LEFT JOIN (
    SELECT c.ticker, max(c.date) AS last_quote_date
    FROM clean_prices AS c, calendar_bounds AS b
    WHERE c.price IS NOT NULL AND c.date BETWEEN b.start_date AND b.end_date
    GROUP BY c.ticker
) AS p ON p.ticker = a.ticker
