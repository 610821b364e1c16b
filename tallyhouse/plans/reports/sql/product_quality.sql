FROM (
    SELECT telemetry_ts_dt::DATE AS date, product_type,
           count(telemetry_id) AS telemetry_rows,
           {{value_ratio: sum(bt_disconnects); count(bt_disconnects); 3}} AS avg_disconnects,
           {{value_ratio: sum(crash_flag); count(crash_flag); 4}} AS crash_rate,
           {{value_ratio: sum(warmth); 1000000 * count(warmth); 2}} AS avg_temp_c
    FROM (SELECT *, {{value_in_millionths: temp_c_num}} AS warmth FROM {{enrich_telemetry}})
    GROUP BY ALL
) LEFT JOIN {{warranty_claim_rate}} USING (product_type)
