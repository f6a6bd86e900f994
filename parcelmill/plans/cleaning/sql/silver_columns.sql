-- The Silver columns of an assessed row.
repaired_id AS shipment_id, shipment_date, parsed_date AS delivery_date, status_label AS status,
trim(failure_reason, ' ') AS status_reason, trim(origin, ' ') AS origin,
trim(destination, ' ') AS destination, trim(carrier, ' ') AS carrier,
round(shipping_cost::VARCHAR::DECIMAL(38, 20), 2)::DECIMAL(7, 2) AS shipping_cost,
shipment_date AS created_at, parsed_date AS updated_at
