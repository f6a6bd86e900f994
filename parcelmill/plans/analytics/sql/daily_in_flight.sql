WITH journeys AS (
    SELECT carrier, shipment_date AS first_day,
        if(status IN ('Pending', 'In Transit'), DATE 'infinity', delivery_date) AS last_day
    FROM warehouse_shipments
    WHERE carrier IS NOT NULL AND first_day <= last_day
        AND status IN ('Pending', 'In Transit', 'Delivered', 'Failed', 'Returned')
)
SELECT carrier, full_date, count(*) FILTER (first_day = full_date) AS started,
    count(*) FILTER (last_day = full_date) AS ended,
    count(*) FILTER (first_day <= full_date AND full_date < last_day) AS in_flight
FROM (SELECT *, DATE '2026-01-01' + unnest(range(365))::INT AS full_date FROM journeys)
GROUP BY ALL
