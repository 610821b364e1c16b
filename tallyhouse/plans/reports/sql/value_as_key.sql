-- The column $1 as a clean id, in lower case if it holds devices.
if('$1' = 'device_id', lower({{value_as_id: $1}}), {{value_as_id: $1}})
