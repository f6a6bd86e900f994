WITH records AS (${cleaned_records}),
failures AS (
    SELECT DISTINCT ON (shipment_id) * FROM records WHERE status = 'Failed'
    ORDER BY sent_at, record_id
),
followed AS (
    SELECT DISTINCT ON (failures.shipment_id) failures.carrier, later.status AS outcome,
        (epoch_us(later.sent_at) - epoch_us(failures.sent_at)) / 3600e6 AS hours
    FROM failures
    LEFT JOIN (FROM records WHERE status IN ('Delivered', 'Returned')) AS later
        ON later.shipment_id = failures.shipment_id
        AND (later.sent_at, later.record_id) > (failures.sent_at, failures.record_id)
    ORDER BY later.sent_at, later.record_id
)
SELECT carrier, count(*) AS failed_shipments,
    count(*) FILTER (outcome = 'Delivered') AS later_delivered,
    count(*) FILTER (outcome = 'Returned') AS later_returned,
    count(*) FILTER (outcome IS NULL) AS unresolved,
    avg(hours) FILTER (outcome = 'Delivered') AS mean_hours_to_delivery
FROM followed
GROUP BY carrier
