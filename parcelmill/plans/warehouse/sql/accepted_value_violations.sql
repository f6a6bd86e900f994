SELECT status, count(*) AS row_count
FROM warehouse_shipments
WHERE status NOT IN ('Delivered', 'Failed', 'Returned', 'Pending', 'In Transit', 'Cancelled')
GROUP BY status
