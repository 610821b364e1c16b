-- The text $1 as a clean id.
CASE WHEN lower({{value_stripped: $1}}) NOT IN ('', 'nan', 'none', 'null')
     THEN {{value_stripped: $1}} END
