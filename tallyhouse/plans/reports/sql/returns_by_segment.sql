SELECT if(grouping(is_late) = 0, 'segment', 'product_type') AS level,
       product_type, channel_name, is_late,
       count(*) AS order_rows,
       sum(returned)::BIGINT AS returned_rows,
       {{value_ratio: sum(returned); count(*); 4}} AS return_rate
FROM {{labelled_order_lines}}
GROUP BY GROUPING SETS ((product_type, channel_name, is_late), (product_type))
