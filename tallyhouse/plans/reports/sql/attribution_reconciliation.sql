SELECT *,
       attributed_revenue / nullif(booked_revenue, 0) AS attribution_ratio,
       booked_revenue / nullif(spend, 0) AS booked_roas
FROM (
    SELECT campaign AS campaign_id,
           ifnull(fsum(spent), 0) AS spend,
           ifnull(fsum(attributed), 0) AS attributed_revenue,
           ifnull(fsum(booked), 0) AS booked_revenue,
           count(DISTINCT order_id_clean) AS orders
    FROM (
        SELECT {{value_as_id: campaign_id}} AS campaign, spent, attributed FROM {{ad_amounts}}
        UNION ALL BY NAME
        SELECT attributed_campaign_id_clean AS campaign, order_id_clean,
               units_sold_num * net_unit_price_num AS booked
        FROM {{silver_orders}}
    )
    WHERE campaign IS NOT NULL
    GROUP BY campaign
)
