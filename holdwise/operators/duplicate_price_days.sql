SELECT date, ticker,
       list_sort(list_distinct(coalesce(list(price) FILTER (WHERE price IS NOT NULL), []))) AS prices,
       count(*) AS rows
FROM clean_prices
GROUP BY date, ticker
HAVING count(*) > 1
