FROM (
    SELECT unnest([
        if(delivery_date < shipment_date, 'delivered_before_shipped', NULL),
        if(status IN ('Delivered', 'Failed', 'Returned') AND delivery_date IS NULL,
            'closed_without_date', NULL),
        if(status IN ('Pending', 'In Transit') AND delivery_date IS NOT NULL,
            'open_with_date', NULL),
        if(status = 'Failed' AND coalesce(status_reason, '') = '', 'failed_without_reason', NULL),
        if(shipping_cost <= 0, 'cost_not_positive', NULL),
        if(created_at IS DISTINCT FROM shipment_date OR updated_at IS DISTINCT FROM delivery_date,
            'audit_dates_differ', NULL)
    ]) AS rule_name, *
    FROM warehouse_shipments
)
WHERE rule_name IS NOT NULL
