SELECT *,
       {{value_as_id: order_id}} AS order_id_clean,
       {{value_as_id: customer_id}} AS customer_id_clean,
       {{value_as_id: product_id}} AS product_id_clean,
       {{value_as_id: sales_channel_id}} AS sales_channel_id_clean,
       {{value_as_id: attributed_campaign_id}} AS attributed_campaign_id_clean,
       {{value_as_time: order_date}} AS order_dt,
       {{value_as_time: delivery_date}} AS delivery_dt,
       {{value_as_time: return_date}} AS return_dt,
       {{value_is_bad: order_date; order_dt}} AS is_order_date_bad,
       {{value_is_bad: delivery_date; delivery_dt}} AS is_delivery_date_bad,
       {{value_as_number: units_sold}} AS units_sold_num,
       {{value_is_bad: units_sold; units_sold_num}} AS is_units_sold_bad,
       {{value_as_number: unit_price}} AS unit_price_num,
       {{value_is_bad: unit_price; unit_price_num}} AS is_unit_price_bad,
       {{value_as_number: net_unit_price}} AS net_unit_price_num,
       {{value_is_bad: net_unit_price; net_unit_price_num}} AS is_net_unit_price_bad,
       {{value_as_number: discount_pct}} AS discount_pct_num,
       {{value_is_bad: discount_pct; discount_pct_num}} AS is_discount_pct_bad,
       {{value_as_number: msrp}} AS msrp_num,
       {{value_is_bad: msrp; msrp_num}} AS is_msrp_bad
FROM fact_orders
