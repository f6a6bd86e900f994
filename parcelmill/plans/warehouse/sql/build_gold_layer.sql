FROM (VALUES
    ('dim_carrier', 'table', (SELECT count(*) FROM (${dim_carrier})), 2),
    ('dim_status', 'table', (SELECT count(*) FROM (${dim_status})), 2),
    ('dim_status_reason', 'table', (SELECT count(*) FROM (${dim_status_reason})), 2),
    ('dim_location', 'table', (SELECT count(*) FROM (${dim_location})), 3),
    ('dim_date', 'table', 365, 11),
    ('fact_shipments', 'table', (SELECT count(*) FROM (${fact_shipments})), 13),
    ('carrier_failure_summary', 'view', (SELECT count(*) FROM (${carrier_failure_summary})), 5),
    ('shipment_performance', 'view', (SELECT count(*) FROM (${shipment_performance})), 8)
) AS models(model, kind, row_count, column_count)
