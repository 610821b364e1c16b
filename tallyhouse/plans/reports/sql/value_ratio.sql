-- The quotient of two whole numbers, rounded half away from zero in integer arithmetic.
try_cast(
    sign($1) * sign($2)
    * ((2 * abs(($1)::HUGEINT) * (10 ** $3)::HUGEINT + abs(($2)::HUGEINT))
       // nullif(2 * abs(($2)::HUGEINT), 0))
    / 10 ** $3
    AS DECIMAL(10, $3))
