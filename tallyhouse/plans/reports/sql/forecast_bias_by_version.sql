SELECT month_start, product_type, forecast_version,
       count(*) AS lines,
       avg(abs(actual - forecast_units) / actual) AS mape,
       sum(abs(actual - forecast_units)) / sum(actual) AS wape,
       sum(forecast_units - actual) / sum(actual) AS bias
FROM {{forecast_lines}}
WHERE actual IS NOT NULL AND forecast_units IS NOT NULL
GROUP BY ALL
