WITH nulls AS (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (delivery_date, updated_at))) FROM warehouse_shipments
),
counted AS (
    SELECT column_name, 'not_null' AS check_name, failures
    FROM (UNPIVOT nulls ON COLUMNS(*) INTO NAME column_name VALUE failures)
    UNION ALL
    SELECT 'shipment_id', 'unique', count(*)
    FROM (${unique_violations}) WHERE table_name = 'warehouse_shipments'
    UNION ALL
    SELECT 'status', 'accepted_values', count(*) FROM (${accepted_value_violations})
)
SELECT column_name, check_name,
    if(check_name = 'not_null' AND column_name IN ('status', 'status_reason', 'created_at'),
        'warn', 'error') AS severity,
    failures, if(failures = 0, 'pass', severity) AS verdict
FROM counted
