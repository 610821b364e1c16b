-- Null and unmatched values of column $2 of table $1, which refers to column $4 of table $3.
SELECT '$1' AS child_table, '$2' AS child_column, '$3' AS parent_table,
       count(*) AS child_rows,
       count(*) - count(wanted) AS null_keys,
       count(wanted) - count(offered) AS unmatched_rows,
       (null_keys + unmatched_rows) / nullif(child_rows, 0) AS orphan_rate
FROM (SELECT {{value_as_key: $2}} AS wanted FROM $1)
LEFT JOIN (SELECT DISTINCT {{value_as_key: $4}} AS offered FROM $3) ON wanted = offered
