SELECT product_type, count(mape) AS cells, avg(mape) AS avg_mape
FROM {{forecast_accuracy}}
GROUP BY ALL
