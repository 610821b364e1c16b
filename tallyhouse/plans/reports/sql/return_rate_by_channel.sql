SELECT channel_name, avg(return_rate) AS avg_return_rate FROM {{sales_mix}} GROUP BY ALL
