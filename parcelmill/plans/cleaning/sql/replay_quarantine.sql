WITH sound AS (WITH bronze_shipments AS (FROM resent_shipments) FROM (${silver_shipments})),
waiting AS (
    SELECT shipment_id, count(*) AS quarantined_rows FROM (${quarantine_shipments}) GROUP BY ALL
)
SELECT sound.*, quarantined_rows
FROM sound JOIN waiting USING (shipment_id) ANTI JOIN (${silver_shipments}) USING (shipment_id)
