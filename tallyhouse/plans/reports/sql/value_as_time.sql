-- The text $1 as a wall-clock time.
list_transform([{{value_stripped: $1}}], lambda t: CASE
    WHEN regexp_matches(t, '^0000|^\d+[-/]\d+[-/]0000|[ T]24:') THEN NULL
    WHEN regexp_full_match(t, '\d{4}-\d\d?-\d\d?[ T]\d\d?:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
        THEN try_strptime(replace(regexp_extract(t, '^[^:]+:..:..'), 'T', ' '), '%Y-%m-%d %H:%M:%S')
             + to_microseconds(rpad(regexp_extract(t, '\.(\d+)', 1), 6, '0')::BIGINT)
    WHEN regexp_full_match(t, '\d{4}-\d\d?-\d\d?T\d\d?:\d\d')
        THEN try_strptime(t, '%Y-%m-%dT%H:%M')
    WHEN regexp_full_match(t, '\d{4}(-\d\d?-\d\d?|/\d\d?/\d\d?)( \d\d?:\d\d(:\d\d)?)?')
        THEN try_strptime(replace(t, '/', '-'), ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S'])
    WHEN regexp_full_match(t, '\d\d?(-\d\d?-|/\d\d?/)\d{4}( \d\d?:\d\d(:\d\d)?)?')
        THEN coalesce(
            try(strptime(replace(t, '/', '-'), ['%m-%d-%Y', '%m-%d-%Y %H:%M', '%m-%d-%Y %H:%M:%S'])),
            try(strptime(replace(t, '/', '-'), ['%d-%m-%Y', '%d-%m-%Y %H:%M', '%d-%m-%Y %H:%M:%S'])))
    WHEN regexp_full_match(t, '\d{4}[-/]\d\d?')
        THEN try_strptime(replace(t, '/', '-'), '%Y-%m')
END)[1]
