SELECT table_name, order_id_clean, row_count,
       if(digits <> '' AND 'ORD-' || digits IN (SELECT order_id_clean FROM {{silver_orders}}),
          'ORD-' || digits, NULL) AS repaired_order_id
FROM (
    SELECT table_name, order_id_clean, count(*) AS row_count,
           regexp_extract(order_id_clean, '^[Oo][Rr][Dd]?-?([0-9]+)$', 1) AS digits
    FROM {{orphan_rows}}
    WHERE order_id_clean IS NOT NULL
    GROUP BY table_name, order_id_clean
)
