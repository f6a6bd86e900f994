SELECT carrier, date_trunc('month', shipment_date)::DATE AS month_start,
    (row_number() OVER (PARTITION BY carrier, month_start
        ORDER BY shipping_cost DESC, shipment_id, shipment_date, status_reason, destination))::INT
        AS cost_rank,
    shipment_id, shipment_date, status_reason, destination, shipping_cost
FROM warehouse_shipments
WHERE status = 'Failed' AND carrier IS NOT NULL AND shipment_date IS NOT NULL
    AND shipping_cost IS NOT NULL
QUALIFY cost_rank <= 10
