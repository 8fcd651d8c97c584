SELECT ticker, count(*) AS rows,
       list_sort(list_distinct(coalesce(list(currency_code) FILTER (WHERE currency_code IS NOT NULL), []))) AS currencies,
       bool_or(currency_code IS NULL) AS has_null_currency
FROM dim_assets
GROUP BY ticker
HAVING count(*) > 1
