SELECT ${failure_counts}, count(*) FILTER (status = 'Delivered') AS delivered_shipments,
    ${failure_rate} AS failure_rate, ${failure_cost} AS failure_cost
FROM (${reported_rows})
