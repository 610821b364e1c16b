SELECT unnest(['revenue', 'orders', 'late_shipments', 'on_time_rate', 'return_rate']) AS metric,
       unnest([coalesce(fsum(revenue), 0), count(DISTINCT order_id_clean),
               count(*) FILTER (is_late = 1), avg(1 - is_late), avg(returned)]) AS value
FROM {{labelled_order_lines}}
UNION ALL
SELECT 'pv_to_atc_rate', sum(add_to_cart) / nullif(sum(product_view), 0)
FROM {{funnel_daily_strict}}
UNION ALL
SELECT unnest(['spend', 'attributed_revenue', 'roas']),
       unnest([paid, claimed, claimed / nullif(paid, 0)])
FROM (
    SELECT coalesce(fsum(spend), 0) AS paid, coalesce(fsum(attributed_revenue), 0) AS claimed
    FROM {{marketing_performance}}
)
UNION ALL
SELECT 'mape', avg(mape) FROM {{forecast_accuracy}}
