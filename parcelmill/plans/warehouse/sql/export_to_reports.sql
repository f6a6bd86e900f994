WITH bronze_shipments AS (${ingest_csv_export}),
warehouse_shipments AS (${silver_shipments})
FROM (${shipment_performance})
