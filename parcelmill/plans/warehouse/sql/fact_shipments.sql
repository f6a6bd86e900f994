WITH shipments AS (FROM warehouse_shipments)
SELECT ${fact_columns} FROM (${keyed_rows})
