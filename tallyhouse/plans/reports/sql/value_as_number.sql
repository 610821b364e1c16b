-- The text $1 as a finite number.
CASE WHEN regexp_full_match({{value_stripped: $1}}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND isfinite(try_cast({{value_stripped: $1}} AS DOUBLE))
     THEN try_cast({{value_stripped: $1}} AS DOUBLE) END
