SELECT ticker
FROM trade_ledger
GROUP BY ticker
HAVING abs(sum(amount)) >= 1e-9 AND sum(amount) > 0
