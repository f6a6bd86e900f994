-- The fact rows that reports count, with the values behind their keys.
WITH shipments AS (FROM warehouse_shipments)
FROM (${keyed_rows})
WHERE status_key IS NOT NULL AND carrier_key IS NOT NULL
