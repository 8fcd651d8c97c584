SELECT ticker, count(*) AS trades, sum(amount) AS net_amount,
       min(date) AS first_date, max(date) AS last_date
FROM clean_transactions
WHERE ticker IS NOT NULL
  AND ticker NOT IN (SELECT ticker FROM clean_metadata WHERE ticker IS NOT NULL)
GROUP BY ticker
