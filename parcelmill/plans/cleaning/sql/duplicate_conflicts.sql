-- A value in a list is never null, so nulls count as one distinct value.
SELECT repaired_id AS shipment_id, count(*) AS row_count,
    count(DISTINCT (shipment_date, delivery_date, status, failure_reason, carrier, shipping_cost,
        origin, destination)) AS version_count,
    concat_ws(',',
        if(count(DISTINCT [shipment_date]) > 1, 'shipment_date', NULL),
        if(count(DISTINCT [delivery_date]) > 1, 'delivery_date', NULL),
        if(count(DISTINCT [status]) > 1, 'status', NULL),
        if(count(DISTINCT [failure_reason]) > 1, 'failure_reason', NULL),
        if(count(DISTINCT [carrier]) > 1, 'carrier', NULL),
        if(count(DISTINCT [shipping_cost]) > 1, 'shipping_cost', NULL),
        if(count(DISTINCT [origin]) > 1, 'origin', NULL),
        if(count(DISTINCT [destination]) > 1, 'destination', NULL)) AS conflicting_columns,
    min(shipment_date) AS first_shipment_date, max(shipment_date) AS last_shipment_date
FROM (${ranked_bronze})
WHERE NOT invalid_id
GROUP BY repaired_id
HAVING count(*) > 1
