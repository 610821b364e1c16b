SELECT product_type,
       count(*) FILTER (is_late = 1) AS late_rows,
       count(*) FILTER (is_late = 0) AS on_time_rows,
       avg(returned) FILTER (is_late = 1) AS late_return_rate,
       avg(returned) FILTER (is_late = 0) AS on_time_return_rate,
       late_return_rate / nullif(on_time_return_rate, 0) AS lift,
       fsum(revenue * is_late * returned) AS late_returned_revenue
FROM {{labelled_order_lines}}
WHERE days_late IS NOT NULL
GROUP BY product_type
