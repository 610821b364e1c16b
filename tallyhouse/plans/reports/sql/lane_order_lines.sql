-- Fulfillment rows with a missing carrier or warehouse named UNKNOWN.
SELECT * REPLACE (ifnull(carrier, 'UNKNOWN') AS carrier, ifnull(warehouse_id, 'UNKNOWN') AS warehouse_id)
FROM {{order_fulfillment}}
