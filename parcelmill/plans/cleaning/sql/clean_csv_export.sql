WITH bronze_shipments AS (${ingest_csv_export})
SELECT 'quarantine' AS layer, * RENAME (failure_reason AS reason) FROM (${quarantine_shipments})
UNION ALL
SELECT 'silver', shipment_id, shipment_date, delivery_date::VARCHAR, status, status_reason, origin,
    destination, carrier, shipping_cost::DOUBLE
FROM (${silver_shipments})
