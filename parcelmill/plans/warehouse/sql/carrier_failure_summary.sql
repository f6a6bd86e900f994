SELECT carrier, count(*) AS total_shipments_by_carrier,
    count(*) FILTER (status = 'Failed') AS failed_shipments,
    ${failure_cost} AS failed_shipping_cost_by_carrier,
    ${failure_rate} AS failure_rate_by_carrier
FROM (${reported_rows})
GROUP BY carrier
