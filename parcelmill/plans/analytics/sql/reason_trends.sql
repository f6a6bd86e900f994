WITH failures AS (
    SELECT status_reason, date_trunc('month', shipment_date)::DATE AS month_start, count(*) AS n
    FROM (${reported_rows})
    WHERE year(shipment_date) = 2026 AND status = 'Failed' AND status_reason IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT DISTINCT status_reason, make_date(2026, unnest(range(1, 13)), 1) AS month_start
    FROM failures
)
SELECT status_reason, month_start, coalesce(n, 0) AS failed_shipments,
    lag(failed_shipments) OVER (PARTITION BY status_reason ORDER BY month_start) AS previous_failed,
    failed_shipments - previous_failed AS failed_change,
    failed_change / nullif(previous_failed, 0) AS growth
FROM grid LEFT JOIN failures USING (status_reason, month_start)
