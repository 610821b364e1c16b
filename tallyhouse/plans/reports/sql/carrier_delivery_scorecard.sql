WITH carriers AS MATERIALIZED (
    SELECT carrier,
           count(*) AS order_rows,
           count(days_late) AS delivered,
           sum(is_late)::BIGINT AS late,
           late / nullif(delivered, 0) AS late_rate,
           avg(days_late) FILTER (is_late = 1) AS avg_days_when_late,
           avg(shipping_cost_num) AS avg_shipping_cost
    FROM {{lane_order_lines}}
    GROUP BY carrier
)
SELECT *,
       CASE WHEN late_rate IS NOT NULL THEN
           (SELECT 1 + count(*) FROM carriers worse WHERE worse.late_rate > own.late_rate)::INT
       END AS late_rank
FROM carriers own
