-- Forecast error per month label $1. Errors are rounded up at 24 places, so an exact tie stays one.
SELECT $1 AS month, region, product_type,
       {{value_ratio: sum(error); count(error) * any_value(unit); 4}} AS mape
FROM (
    SELECT *, 1000000000000000000000000::HUGEINT AS unit,
           (abs(actual::HUGEINT - forecast_units) * unit + actual::HUGEINT - 1) // actual::HUGEINT
               AS error
    FROM {{forecast_lines}}
)
GROUP BY ALL
