SELECT upper(regexp_replace(ticker, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS ticker,
       list_sort(list_distinct(list(ticker))) AS spellings,
       count(*) AS rows
FROM trade_ledger
WHERE ticker IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT ticker) >= 2
