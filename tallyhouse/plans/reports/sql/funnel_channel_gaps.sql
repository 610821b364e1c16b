WITH days AS MATERIALIZED (FROM {{funnel_daily_strict}} WHERE product_view > 0),
rated AS (
    SELECT *, (
        SELECT sum(add_to_cart) / sum(product_view) FROM days
        WHERE days.product_type IS NOT DISTINCT FROM own.product_type
    ) AS type_rate
    FROM days own
)
SELECT sales_channel_id, channel_name, seen AS product_view, carted AS add_to_cart,
       carted / seen AS pv_to_atc_rate, due / seen AS expected_rate, due - carted AS carts_missed
FROM (
    SELECT sales_channel_id, channel_name, sum(product_view)::BIGINT AS seen,
           sum(add_to_cart)::BIGINT AS carted, fsum(product_view * type_rate) AS due
    FROM rated
    GROUP BY ALL
)
