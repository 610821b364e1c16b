SELECT event_date AS date, * EXCLUDE (event_date, sales_channel_id)
FROM {{funnel_daily_strict}}
ORDER BY event_date DESC NULLS FIRST, sales_channel_id, product_type
LIMIT 50
