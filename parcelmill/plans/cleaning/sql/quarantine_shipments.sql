SELECT repaired_id AS shipment_id, shipment_date, delivery_date, upper(trim(status, ' ')) AS status,
    trim(failure_reason, ' ') AS failure_reason, trim(origin, ' ') AS origin,
    trim(destination, ' ') AS destination, trim(carrier, ' ') AS carrier, shipping_cost
FROM (${ranked_bronze})
WHERE in_quarantine
