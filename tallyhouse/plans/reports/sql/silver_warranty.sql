SELECT *,
       {{value_as_id: order_id}} AS order_id_clean,
       lower({{value_as_id: device_id}}) AS device_id_clean,
       {{value_as_time: claim_date}} AS claim_dt,
       if(order_id_clean LIKE 'OR-%', 1, 0) AS is_order_prefix_bad
FROM fact_warranty_claims
