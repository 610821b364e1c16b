-- 1 if there was text $1 and no value $2 came of it.
($1 IS NOT NULL AND $2 IS NULL)::INT
