SELECT greatest(DATE '${floor}', min(date)) AS start_date, DATE '${as_of}' AS end_date
FROM (
    SELECT date FROM clean_transactions
    UNION ALL SELECT date FROM clean_prices
    UNION ALL SELECT date FROM clean_fx_rates
)
HAVING min(date) IS NOT NULL
