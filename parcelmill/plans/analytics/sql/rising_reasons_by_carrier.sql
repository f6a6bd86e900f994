WITH dated AS (
    SELECT *, month(shipment_date) AS month FROM (${reported_rows}) WHERE year(shipment_date) = 2026
),
volumes AS (SELECT carrier, month, count(*) AS volume FROM dated GROUP BY ALL),
failures AS (
    SELECT carrier, month, status_reason, count(*) AS n
    FROM dated WHERE status = 'Failed' AND status_reason IS NOT NULL GROUP BY ALL
),
fitted AS (
    SELECT carrier, status_reason, sum(n)::BIGINT AS failed_shipments,
        count(*)::INT AS active_months, regr_slope(coalesce(n, 0) / volume, month) AS slope
    FROM volumes
    JOIN (SELECT DISTINCT carrier, status_reason FROM failures) USING (carrier)
    LEFT JOIN failures USING (carrier, month, status_reason)
    GROUP BY ALL
)
SELECT * EXCLUDE (slope), if(abs(slope) <= 1e-12, 0, slope) AS monthly_slope,
    monthly_slope > 0 AS is_rising
FROM fitted
WHERE failed_shipments >= 5 AND active_months >= 3
