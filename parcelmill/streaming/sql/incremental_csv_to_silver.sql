WITH bronze_shipments AS (${ingest_csv_export})
FROM (${silver_shipments})
