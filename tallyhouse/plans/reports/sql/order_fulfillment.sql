SELECT *,
       if(actual_dt > promised_dt, 1, 0) AS is_late,
       floor((epoch_us(actual_dt) - epoch_us(promised_dt)) / 86400e6)::INT AS days_late,
       coalesce(units_sold_num * net_unit_price_num, 0) AS revenue
FROM {{silver_orders}} LEFT JOIN {{shipment_rollup}} USING (order_id_clean)
