SELECT ticker, sum(amount) AS net_amount
FROM clean_transactions
GROUP BY ticker
HAVING sum(amount) < -1e-9
