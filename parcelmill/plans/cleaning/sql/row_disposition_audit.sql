SELECT repaired_id, if(in_silver, 'both', 'neither') AS disposition, shipment_id, shipment_date,
    delivery_date, status, failure_reason, carrier, shipping_cost, origin, destination
FROM (${ranked_bronze})
WHERE in_silver = in_quarantine
