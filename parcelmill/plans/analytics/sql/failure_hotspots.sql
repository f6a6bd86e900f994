WITH dated AS (
    SELECT *, date_trunc('month', shipment_date)::DATE AS month_start FROM warehouse_shipments
),
segments AS (
    SELECT carrier, origin, destination, month_start, ${failure_counts},
        bit_count(grouping(carrier, origin, destination, month_start)) AS free_axes,
        (SELECT count(*) FROM dated) AS all_rows,
        (SELECT count(*) FROM dated WHERE status = 'Failed') AS all_failed
    FROM dated
    GROUP BY CUBE (carrier, origin, destination, month_start)
)
SELECT carrier, origin, destination, month_start, total_shipments, failed_shipments,
    (failed_shipments / total_shipments) / (all_failed / all_rows) AS lift,
    failed_shipments - total_shipments * (all_failed / all_rows) AS excess_failures
FROM segments
WHERE free_axes BETWEEN 1 AND 3
    AND free_axes = 4 - list_count([carrier, origin, destination, month_start::VARCHAR])
    AND total_shipments >= 20 AND all_failed > 0
    AND 2 * failed_shipments * all_rows >= 3 * total_shipments * all_failed
