SELECT event_date, sales_channel_id, channel_name, product_type, product_view, add_to_cart,
       NULL::BIGINT AS purchase, pv_to_atc_rate, atc_to_purchase_rate
FROM {{funnel_daily_events}}
