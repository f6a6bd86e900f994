SELECT nullif(shipment_id, '') AS shipment_id, shipment_date,
    nullif(delivery_date, '') AS delivery_date, nullif(status, '') AS status,
    nullif(failure_reason, '') AS failure_reason, nullif(carrier, '') AS carrier, shipping_cost,
    nullif(origin, '') AS origin, nullif(destination, '') AS destination
FROM bronze_shipments
