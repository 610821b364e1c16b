WITH lane_months AS (
    SELECT carrier, warehouse_id, date_trunc('month', promised_dt)::DATE AS month,
           count(*) AS lines, sum(is_late) AS late_lines
    FROM {{lane_order_lines}}
    WHERE days_late IS NOT NULL
    GROUP BY ALL
), offences AS (
    FROM lane_months
    QUALIFY late_lines * sum(lines) OVER (PARTITION BY month)
            > lines * sum(late_lines) OVER (PARTITION BY month)
), runs AS (
    SELECT *, 12 * year(month) + month(month)
              - row_number() OVER (PARTITION BY carrier, warehouse_id ORDER BY month) AS run
    FROM offences
)
SELECT carrier, warehouse_id, min(month) AS first_month, max(month) AS last_month,
       count(*)::INT AS months, sum(lines)::BIGINT AS delivered, sum(late_lines)::BIGINT AS late
FROM runs
GROUP BY carrier, warehouse_id, run
HAVING count(*) >= 2
