WITH cells AS (
    SELECT 'bronze_shipments' AS table_name, *
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT * REPLACE (if(shipping_cost = 0, 0, shipping_cost) AS shipping_cost)
            FROM bronze_shipments)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'warehouse_shipments', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM warehouse_shipments)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT 'bronze_shipments' AS table_name, column_name, column_type
    FROM (DESCRIBE bronze_shipments)
    UNION ALL
    SELECT 'warehouse_shipments', column_name, column_type FROM (DESCRIBE warehouse_shipments)
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
    row_count - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
    if(column_type = 'VARCHAR', count(*) FILTER (trim(value, ' ') = ''), NULL) AS blank_count,
    if(column_type = 'VARCHAR', max(length(value)), NULL)::INT AS max_length,
    min(if(column_type = 'DATE', value, NULL)::DATE) AS min_date,
    max(if(column_type = 'DATE', value, NULL)::DATE) AS max_date
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
