SELECT date_id, currency_code,
       CASE WHEN currency_code = '${base}' THEN 1.0 ELSE currency_rate END AS currency_rate
FROM fact_fx_rates
