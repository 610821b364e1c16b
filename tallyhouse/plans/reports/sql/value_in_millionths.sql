-- The amount $1 as a whole number of millionths.
round($1 * 1e6)::HUGEINT
