WITH shipments AS (${cleaned_records})
SELECT record_id, ${fact_columns} FROM (${keyed_rows})
