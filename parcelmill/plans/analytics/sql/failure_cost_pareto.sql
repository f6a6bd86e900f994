WITH lanes AS (
    SELECT origin, destination, count(*) AS failed_shipments,
        ${failure_cost} AS failed_shipping_cost
    FROM warehouse_shipments
    WHERE status = 'Failed' AND origin IS NOT NULL AND destination IS NOT NULL AND shipping_cost > 0
    GROUP BY 1, 2
)
SELECT *, row_number() OVER by_cost AS cost_rank,
    (sum(failed_shipping_cost) OVER by_cost)::DOUBLE / (sum(failed_shipping_cost) OVER ())::DOUBLE
        AS cumulative_share,
    5 * (sum(failed_shipping_cost) OVER by_cost - failed_shipping_cost)
        < 4 * sum(failed_shipping_cost) OVER () AS is_vital
FROM lanes
WINDOW by_cost AS (ORDER BY failed_shipping_cost DESC, origin, destination)
