SELECT c.currency_code, r.last_rate_date,
       CAST(DATE '${as_of}' - r.last_rate_date AS INTEGER) AS days_stale
FROM (SELECT DISTINCT currency_code FROM dim_assets WHERE currency_code IS NOT NULL) AS c
LEFT JOIN (
    SELECT f.currency_code, max(f.date) AS last_rate_date
    FROM clean_fx_rates AS f, calendar_bounds AS b
    WHERE f.rate IS NOT NULL AND f.date BETWEEN b.start_date AND b.end_date
    GROUP BY f.currency_code
) AS r ON r.currency_code = c.currency_code
