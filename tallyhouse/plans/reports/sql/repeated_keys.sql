-- The values of id column $2 that several rows of table $1 hold.
SELECT '$1' AS table_name, key_value, sum(copies)::BIGINT AS row_count, count(*) AS variants
FROM (
    SELECT {{value_as_key: $2}} AS key_value,
           COLUMNS(lambda name: name NOT IN ('$2', 'load_date', 'source_row')),
           count(*) AS copies
    FROM $1
    GROUP BY ALL
)
WHERE key_value IS NOT NULL
GROUP BY key_value
HAVING sum(copies) > 1
