WITH touches AS MATERIALIZED (
    SELECT customer_id_clean AS visitor, event_ts_dt, campaign_id_clean
    FROM {{silver_web_events}}
    WHERE campaign_id_clean IS NOT NULL
), credited AS (
    SELECT *, (
        SELECT campaign_id_clean FROM touches
        WHERE visitor = customer_id_clean
          AND event_ts_dt BETWEEN order_dt - INTERVAL 7 DAY AND order_dt
        ORDER BY event_ts_dt DESC, campaign_id_clean
        LIMIT 1
    ) AS campaign_id
    FROM {{silver_orders}}
)
SELECT campaign_id,
       count(*) AS order_rows,
       ifnull(fsum(units_sold_num * net_unit_price_num), 0) AS revenue,
       count(*) FILTER (attributed_campaign_id_clean = campaign_id) AS agreeing_rows
FROM credited
GROUP BY campaign_id
