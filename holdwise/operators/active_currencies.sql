SELECT DISTINCT currency_code
FROM (
    SELECT ticker, currency_code
    FROM trade_ledger
    GROUP BY ticker, currency_code
    HAVING abs(sum(amount)) >= 1e-9 AND sum(amount) > 0
)
WHERE currency_code <> '${base}'
