-- The order among the raw rows of one id; DuckDB sorts nulls last.
shipment_date, shipment_id, delivery_date, status, failure_reason, carrier, shipping_cost,
origin, destination
