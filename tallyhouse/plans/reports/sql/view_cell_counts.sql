-- Rows, columns and nulls of view $1, whose rows are the statement $2.
SELECT '$1' AS view_name, row_count, len(filled)::INT AS column_count,
       (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells
FROM (
    SELECT row_count, list_value(*COLUMNS(* EXCLUDE (row_count))) AS filled
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {{$2}})
)
