WITH lanes AS (
    SELECT origin, destination, ${failure_counts},
        failed_shipments / total_shipments AS failure_share, ${failure_cost} AS failed_shipping_cost
    FROM warehouse_shipments
    WHERE origin IS NOT NULL AND destination IS NOT NULL
    GROUP BY 1, 2
),
best AS (
    SELECT origin, destination, carrier AS best_carrier,
        count(*) FILTER (status = 'Failed') / count(*) AS best_carrier_share
    FROM warehouse_shipments
    WHERE carrier IS NOT NULL
    GROUP BY 1, 2, 3
    HAVING count(*) >= 10
    QUALIFY row_number() OVER (
        PARTITION BY origin, destination ORDER BY best_carrier_share, count(*) DESC, carrier) = 1
)
FROM lanes LEFT JOIN best USING (origin, destination)
