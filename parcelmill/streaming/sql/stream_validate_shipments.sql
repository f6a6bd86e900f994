SELECT record_id, repaired_id AS shipment_id,
    CASE
        WHEN invalid_id THEN 'invalid_id'
        WHEN missing_date THEN 'missing_date'
        WHEN NOT eligible THEN 'unknown_status'
        ELSE 'trusted'
    END AS verdict,
    cleaned.status, cleaned.delivery_date, cleaned.shipping_cost
FROM (${assessed_records}) LEFT JOIN (${cleaned_records}) AS cleaned USING (record_id)
