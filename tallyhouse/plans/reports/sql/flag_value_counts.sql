-- The values of column $3 that raise flag $4 in table $1, whose silver form is the statement $2.
SELECT '$1' AS table_name, '$4' AS flag_name, $3 AS raw_value, count(*) AS row_count
FROM {{$2}}
WHERE $4 = 1
GROUP BY $3
