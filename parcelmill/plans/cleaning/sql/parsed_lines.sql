-- Every export line with its kind and, for records, its typed fields.
WITH tokenised AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS tokens
    FROM export_lines
),
unquoted AS (
    SELECT *, [
        nullif(if(starts_with(token, '"'), replace(token[2:-2], '""', '"'), token), '')
        FOR token IN tokens
    ] AS fields
    FROM tokenised
)
SELECT line_id, file_name, line_no,
    fields[1] AS shipment_id,
    if(regexp_full_match(fields[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND fields[2] >= '0001',
        try_cast(fields[2] AS DATE), NULL) AS shipment_date,
    fields[3] AS delivery_date,
    fields[4] AS status,
    fields[5] AS failure_reason,
    fields[6] AS carrier,
    if(regexp_full_match(fields[7], '-?[0-9]+([.][0-9]+)?'), try_cast(fields[7] AS DOUBLE), NULL)
        AS shipping_cost,
    fields[8] AS origin,
    fields[9] AS destination,
    CASE
        WHEN line_text IN ('', 'shipment_id,shipment_date,delivery_date,status,failure_reason,'
            || 'carrier,shipping_cost,origin,destination') THEN 'skipped'
        WHEN len(tokens) = 9 AND array_to_string(tokens, ',') = line_text
            AND (fields[2] IS NULL) = (shipment_date IS NULL)
            AND (fields[7] IS NULL) = (shipping_cost IS NULL) THEN 'record'
        ELSE 'malformed'
    END AS line_kind
FROM unquoted
