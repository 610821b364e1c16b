SELECT order_dt::DATE AS date,
       count(DISTINCT order_id_clean) AS orders,
       fsum(revenue) AS revenue,
       {{value_ratio: sum(returned); count(*); 4}} AS return_rate,
       {{value_ratio: sum(1 - is_late); count(*); 4}} AS on_time_rate,
       {{value_ratio: sum(days_late); count(days_late); 2}} AS avg_days_late
FROM {{labelled_order_lines}}
WHERE order_dt IS NOT NULL
GROUP BY order_dt::DATE
