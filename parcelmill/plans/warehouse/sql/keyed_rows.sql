-- The Silver rows of `shipments`, followed by their keys in the warehouse's dimensions.
WITH names AS (
    SELECT unnest([city, city || ', ' || country]) AS name, location_key FROM (${dim_location})
)
SELECT shipments.*,
    if(year(shipment_date) = 2026, strftime(shipment_date, '%Y%m%d')::INT, NULL)
        AS shipment_date_key,
    if(year(delivery_date) = 2026, strftime(delivery_date, '%Y%m%d')::INT, NULL)
        AS delivery_date_key,
    if(status IN (SELECT status FROM warehouse_shipments), md5(status), NULL) AS status_key,
    if(status_reason IN (SELECT status_reason FROM warehouse_shipments), md5(status_reason), NULL)
        AS status_reason_key,
    origins.location_key AS origin_key,
    destinations.location_key AS destination_key,
    if(carrier IN (SELECT carrier FROM warehouse_shipments), md5(carrier), NULL) AS carrier_key
FROM shipments
LEFT JOIN names AS origins ON origins.name = origin
LEFT JOIN names AS destinations ON destinations.name = destination
