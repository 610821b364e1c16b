SELECT funnel.*, ifnull(touched, 0) AS was_rebuilt
FROM {{funnel_daily_strict}} funnel
LEFT JOIN (
    SELECT DISTINCT event_ts_dt::DATE AS day, 1 AS touched
    FROM {{silver_web_events}}
    WHERE load_date = (SELECT max(load_date) FROM fact_web_events)
) ON day IS NOT DISTINCT FROM event_date
