SELECT timezone('UTC', loaded_at) AS loaded_at, count(*) AS rows,
       count(*) FILTER (WHERE lag > 1) AS late_rows,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (
    SELECT loaded_at,
           CAST(timezone('UTC', loaded_at) AS DATE)
             - CAST(strptime(left(replace(trade_date, '.', '-'), 10), '%Y-%m-%d') AS DATE) AS lag
    FROM trade_ledger
)
GROUP BY loaded_at
