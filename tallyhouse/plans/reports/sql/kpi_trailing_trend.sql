WITH lines AS MATERIALIZED (SELECT order_dt::DATE AS day, * FROM {{labelled_order_lines}})
SELECT date,
       count(DISTINCT order_id_clean) FILTER (date - day < 28) AS orders,
       fsum(revenue) FILTER (date - day < 28) AS revenue,
       avg(returned) FILTER (date - day < 28) AS return_rate,
       avg(1 - is_late) FILTER (date - day < 28) AS on_time_rate,
       avg(1 - is_late) FILTER (date - day >= 28) AS prior_on_time_rate
FROM (SELECT DISTINCT day AS date FROM lines) JOIN lines ON day BETWEEN date - 55 AND date
GROUP BY date
