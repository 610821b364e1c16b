-- Rows, empty cells and the total of column $2 in mart $1.
SELECT '$1' AS mart_name, row_count,
       (row_count * len(filled) - list_sum(filled))::BIGINT AS empty_cells, rate_total
FROM (
    SELECT row_count, rate_total, list_value(*COLUMNS(* EXCLUDE (row_count, rate_total))) AS filled
    FROM (
        SELECT count(*) AS row_count, ifnull(sum($2), 0)::DOUBLE AS rate_total,
               count(nullif(COLUMNS(*)::VARCHAR, ''))
        FROM {{$1}}
    )
)
