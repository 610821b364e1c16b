-- Planning lines with their calendar month and, if it is a positive whole number, their actual.
SELECT * EXCLUDE (units), if(units > 0 AND units = floor(units), units, NULL) AS actual
FROM (
    SELECT *, {{value_as_number: actual_units}} AS units,
           date_trunc('month', {{value_as_time: month}})::DATE AS month_start
    FROM fact_demand_forecast_vs_actual
)
