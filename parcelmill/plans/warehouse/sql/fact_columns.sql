-- The fact's columns of a keyed row.
shipment_id, shipment_date, delivery_date, COLUMNS('_key'), shipping_cost, created_at, updated_at
