SELECT carrier, count(*) AS total_shipments,
    count(*) FILTER (status IN ('Pending', 'In Transit')) AS open_shipments,
    count(*) FILTER (status = 'Failed') AS failed_shipments,
    ${failure_cost} AS failed_shipping_cost, failed_shipments / total_shipments AS failure_share
FROM (${latest_records})
WHERE carrier IS NOT NULL
GROUP BY carrier
