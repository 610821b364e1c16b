SELECT region, product_type, avg(mape) AS avg_mape FROM {{forecast_accuracy}} GROUP BY ALL
