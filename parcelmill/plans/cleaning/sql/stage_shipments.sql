SELECT repaired_id AS shipment_id, shipment_date, date_text AS delivery_date,
    trim(origin, ' ') AS origin, trim(destination, ' ') AS destination, status_label AS status,
    trim(failure_reason, ' ') AS status_reason, trim(carrier, ' ') AS carrier, shipping_cost
FROM (${ranked_bronze})
WHERE in_staging
