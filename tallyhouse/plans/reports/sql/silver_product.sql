SELECT *,
       {{value_as_id: product_id}} AS product_id_clean,
       {{value_as_id: primary_supplier_id}} AS primary_supplier_id_clean,
       {{value_as_time: launch_date}} AS launch_dt,
       {{value_is_bad: launch_date; launch_dt}} AS is_launch_date_bad,
       {{value_as_number: msrp}} AS msrp_num,
       {{value_is_bad: msrp; msrp_num}} AS is_msrp_bad
FROM dim_product
