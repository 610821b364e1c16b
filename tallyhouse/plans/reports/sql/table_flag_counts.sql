-- Flagged rows per flag of table $1, whose silver form is the statement $2.
SELECT '$1' AS table_name, flag_name, row_count, flagged_rows
FROM (
    SELECT count(*) AS row_count, ifnull(sum(COLUMNS('^is_.*_bad$')), 0)::BIGINT FROM {{$2}}
) UNPIVOT (flagged_rows FOR flag_name IN (COLUMNS('^is_')))
