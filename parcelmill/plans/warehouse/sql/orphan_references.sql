WITH referred AS (
    SELECT DISTINCT record_id,
        unnest(['carrier', 'failure_reason', 'origin', 'destination']) AS column_name,
        trim(unnest([carrier, failure_reason, origin, destination]), ' ') AS orphan_value
    FROM shipment_feed
),
known AS (
    SELECT
        unnest(['carrier', 'failure_reason', 'origin', 'origin', 'destination', 'destination'])
            AS column_name,
        unnest([carrier, status_reason, origin, destination, origin, destination]) AS orphan_value
    FROM warehouse_shipments
)
FROM referred ANTI JOIN known USING (column_name, orphan_value) WHERE orphan_value IS NOT NULL
UNION
SELECT record_id, 'shipment_date', shipment_date::VARCHAR
FROM shipment_feed WHERE year(shipment_date) <> 2026
