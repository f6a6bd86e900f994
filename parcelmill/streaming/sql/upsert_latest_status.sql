WITH latest AS (${latest_records})
SELECT * EXCLUDE (record_id, sent_at, received_at), record_id FROM latest
UNION ALL
SELECT *, NULL FROM warehouse_shipments ANTI JOIN latest USING (shipment_id)
