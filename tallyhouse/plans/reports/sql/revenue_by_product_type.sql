SELECT product_type, fsum(revenue) AS revenue FROM {{sales_mix}} GROUP BY ALL
