WITH loaded AS (
    SELECT 'silver' AS layer, shipment_id, shipment_date FROM (${silver_shipments})
    UNION ALL
    SELECT 'quarantine', shipment_id, shipment_date FROM (${quarantine_shipments})
)
SELECT table_name, count(layer) AS file_rows, count(layer) AS loaded_rows,
    count(DISTINCT shipment_id) AS distinct_ids,
    min(shipment_date) AS first_shipment_date, max(shipment_date) AS last_shipment_date
FROM (VALUES ('silver'), ('quarantine')) AS names(table_name)
LEFT JOIN loaded ON layer = table_name
GROUP BY table_name
