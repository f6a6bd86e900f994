WITH reasons AS (
    SELECT status_reason, count(*) AS failed_shipments, ${failure_cost} AS failed_shipping_cost,
        (sum(count(*)) OVER ())::BIGINT AS whole
    FROM (${reported_rows})
    WHERE status = 'Failed'
    GROUP BY status_reason
)
SELECT * EXCLUDE (whole),
    ((((2000000 * failed_shipments + whole) // (2 * whole) + 50) // 100) * 0.01)::DECIMAL(5, 2)
        AS share_of_failures
FROM reasons
