SELECT
    ['month,carrier,status_reason', 'month,carrier', 'month,status_reason', 'month',
        'carrier,status_reason', 'carrier', 'status_reason', 'total']
        [grouping(month, carrier, status_reason) + 1] AS grouped_by,
    month, carrier, status_reason, ${failure_counts},
    count(*) FILTER (status = 'Delivered') AS delivered_shipments,
    ${failure_cost} AS failed_shipping_cost
FROM (SELECT *, month(shipment_date)::INT AS month FROM (${reported_rows}))
WHERE year(shipment_date) = 2026
GROUP BY CUBE (month, carrier, status_reason)
HAVING count(*) > 0
