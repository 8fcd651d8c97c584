SELECT DISTINCT ticker FROM trade_ledger WHERE ticker IS NOT NULL
