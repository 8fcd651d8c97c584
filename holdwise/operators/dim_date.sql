SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS BIGINT) AS date_id,
       d AS date,
       CAST(year(d) AS BIGINT) AS date_year,
       CAST(month(d) AS BIGINT) AS date_month,
       strftime(d, '%B') AS date_month_name,
       CAST(day(d) AS BIGINT) AS date_day,
       strftime(d, '%A') AS date_weekday
FROM (
    SELECT CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS d
    FROM calendar_bounds
    WHERE start_date <= end_date
)
