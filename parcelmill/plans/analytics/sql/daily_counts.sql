-- Shipments and failures per carrier and day of dispatch.
SELECT carrier, shipment_date AS full_date, ${failure_counts}
FROM warehouse_shipments
WHERE carrier IS NOT NULL AND shipment_date IS NOT NULL
GROUP BY 1, 2
