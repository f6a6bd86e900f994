WITH source AS (
    SELECT carrier, count(*) AS source_rows,
        count(DISTINCT shipment_id) + count(*) FILTER (shipment_id IS NULL) AS distinct_shipments
    FROM warehouse_shipments
    WHERE status IS NOT NULL
    GROUP BY carrier
)
SELECT carrier, distinct_shipments, source_rows - distinct_shipments AS repeated_rows,
    total_shipments_by_carrier - source_rows AS multiplied_rows,
    total_shipments_by_carrier AS reported_shipments,
    (reported_shipments - distinct_shipments) / distinct_shipments AS overcount
FROM source JOIN (${carrier_failure_summary}) USING (carrier)
