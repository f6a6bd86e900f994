WITH judged AS (
    SELECT *, CASE
        WHEN shipment_id IS NULL OR shipment_date IS NULL OR origin IS NULL OR destination IS NULL
            OR carrier IS NULL OR shipping_cost IS NULL THEN 'missing_value'
        WHEN coalesce(status, '')
            NOT IN ('Delivered', 'Failed', 'Returned', 'Pending', 'In Transit', 'Cancelled')
            THEN 'unknown_status'
        WHEN year(shipment_date) <> 2026 THEN 'outside_calendar'
    END AS defect
    FROM warehouse_shipments
),
disposed AS (
    SELECT coalesce(defect, if(row_number() OVER (
        PARTITION BY shipment_id, defect
        ORDER BY shipment_date, delivery_date, status, status_reason, origin, destination, carrier,
            shipping_cost, created_at, updated_at
    ) = 1, 'kept', 'duplicate')) AS disposition, * EXCLUDE (defect)
    FROM judged
),
places AS (SELECT DISTINCT unnest([origin, destination]) AS place FROM warehouse_shipments),
names AS (
    SELECT place, trim(city, ' ') || ', ' || trim(country, ' ') AS name FROM (${located_places})
)
SELECT disposed.* REPLACE (
    if(disposition = 'kept', origins.name, origin) AS origin,
    if(disposition = 'kept', destinations.name, destination) AS destination
)
FROM disposed
LEFT JOIN names AS origins ON origins.place = origin
LEFT JOIN names AS destinations ON destinations.place = destination
