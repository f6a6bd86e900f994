SELECT column_name,
    if(column_name IN ('status', 'status_reason', 'created_at'), 'warn', 'error') AS severity,
    * EXCLUDE (column_name, is_null)
FROM (
    SELECT *,
        unnest(['shipment_id', 'shipment_date', 'origin', 'destination', 'carrier',
            'shipping_cost', 'status', 'status_reason', 'created_at']) AS column_name,
        unnest([shipment_id IS NULL, shipment_date IS NULL, origin IS NULL, destination IS NULL,
            carrier IS NULL, shipping_cost IS NULL, status IS NULL, status_reason IS NULL,
            created_at IS NULL]) AS is_null
    FROM warehouse_shipments
)
WHERE is_null
