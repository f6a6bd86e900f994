WITH cells AS (
    SELECT 'dim_carrier' AS model, *
    FROM (${dim_carrier}) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_status', *
    FROM (${dim_status}) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_status_reason', *
    FROM (${dim_status_reason}) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_location', *
    FROM (${dim_location}) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_date', 'date_key', strftime(range, '%Y%m%d')
    FROM range(DATE '2026-01-01', DATE '2027-01-01', INTERVAL 1 DAY)
    UNION ALL SELECT 'fact_shipments', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (${fact_shipments}))
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
value_counts AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL),
declared AS (
    SELECT model, check_name, unnest(names) AS column_name
    FROM (VALUES
        ('dim_carrier', 'not_null', ['carrier_key', 'carrier']),
        ('dim_carrier', 'unique', ['carrier_key']),
        ('dim_status', 'not_null', ['status_key', 'status']),
        ('dim_status', 'unique', ['status_key']),
        ('dim_status_reason', 'not_null', ['status_reason_key', 'status_reason']),
        ('dim_status_reason', 'unique', ['status_reason_key']),
        ('dim_location', 'not_null', ['location_key', 'city', 'country']),
        ('dim_location', 'unique', ['location_key']),
        ('fact_shipments', 'unique', ['shipment_id']),
        ('fact_shipments', 'not_null', ['shipment_id', 'shipment_date', 'shipment_date_key',
            'status_reason_key', 'origin_key', 'destination_key', 'carrier_key', 'shipping_cost']),
        ('fact_shipments', 'relationships', ['shipment_date_key', 'delivery_date_key',
            'status_key', 'status_reason_key', 'origin_key', 'destination_key', 'carrier_key'])
    ) AS lists(model, check_name, names)
),
judged AS (
    SELECT *, EXISTS (
        FROM cells AS parent
        WHERE parent.model <> 'fact_shipments' AND parent.value = child.value
            AND parent.column_name = regexp_replace(
                regexp_replace(child.column_name, 'shipment_|delivery_', ''),
                'origin|destination', 'location')
    ) AS has_parent
    FROM value_counts AS child
)
SELECT model, column_name, check_name,
    if(check_name = 'not_null' AND model || '.' || column_name
        IN ('dim_status_reason.status_reason', 'fact_shipments.status_reason_key'),
        'warn', 'error') AS severity,
    coalesce(sum(CASE
        WHEN value IS NULL THEN if(check_name = 'not_null', n, 0)
        WHEN check_name = 'unique' AND n > 1 THEN 1
        WHEN check_name = 'relationships' AND NOT has_parent THEN n
    END), 0)::BIGINT AS failures,
    if(failures = 0, 'pass', severity) AS verdict
FROM declared LEFT JOIN judged USING (model, column_name)
GROUP BY model, column_name, check_name
