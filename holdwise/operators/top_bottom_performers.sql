SELECT * FROM (
    SELECT 'top' AS side,
           CAST(row_number() OVER (ORDER BY earning DESC, ticker) AS INTEGER) AS rank,
           ticker_id, ticker, earning
    FROM (
        SELECT s.ticker_id, a.ticker, s.market_value_base - s.cumulative_cost_base AS earning
        FROM daily_snapshot AS s
        JOIN (SELECT DISTINCT ticker_id, ticker FROM dim_assets) AS a ON a.ticker_id = s.ticker_id
        WHERE s.date_id = CAST(strftime(DATE '${as_of}', '%Y%m%d') AS BIGINT)
    )
    QUALIFY rank <= 5
)
UNION ALL
SELECT * FROM (
    SELECT 'bottom' AS side,
           CAST(row_number() OVER (ORDER BY earning ASC, ticker) AS INTEGER) AS rank,
           ticker_id, ticker, earning
    FROM (
        SELECT s.ticker_id, a.ticker, s.market_value_base - s.cumulative_cost_base AS earning
        FROM daily_snapshot AS s
        JOIN (SELECT DISTINCT ticker_id, ticker FROM dim_assets) AS a ON a.ticker_id = s.ticker_id
        WHERE s.date_id = CAST(strftime(DATE '${as_of}', '%Y%m%d') AS BIGINT)
    )
    QUALIFY rank <= 5
)
