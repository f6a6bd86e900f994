SELECT *, count(*) AS occurrences
FROM (
    SELECT 'warehouse_shipments', 'shipment_id', shipment_id FROM warehouse_shipments
    UNION ALL SELECT 'fact_shipments', 'shipment_id', shipment_id FROM (${fact_shipments})
    UNION ALL SELECT 'dim_carrier', 'carrier_key', carrier_key FROM (${dim_carrier})
    UNION ALL SELECT 'dim_status', 'status_key', status_key FROM (${dim_status})
    UNION ALL SELECT 'dim_status_reason', 'status_reason_key', status_reason_key
        FROM (${dim_status_reason})
    UNION ALL SELECT 'dim_location', 'location_key', location_key FROM (${dim_location})
) AS checked(table_name, column_name, repeated_value)
WHERE repeated_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
