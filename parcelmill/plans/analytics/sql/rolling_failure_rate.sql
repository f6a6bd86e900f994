WITH days AS (FROM (${daily_counts}) WHERE year(full_date) = 2026),
grid AS (
    SELECT DISTINCT carrier, DATE '2026-01-01' + unnest(range(365))::INT AS full_date FROM days
)
SELECT carrier, full_date, coalesce(days.total_shipments, 0) AS total_shipments,
    coalesce(days.failed_shipments, 0) AS failed_shipments,
    sum(days.failed_shipments) OVER week / sum(days.total_shipments) OVER week AS share_7d,
    sum(days.failed_shipments) OVER weeks / sum(days.total_shipments) OVER weeks AS share_28d
FROM grid LEFT JOIN days USING (carrier, full_date)
WINDOW week AS (PARTITION BY carrier ORDER BY full_date ROWS 6 PRECEDING),
    weeks AS (PARTITION BY carrier ORDER BY full_date ROWS 27 PRECEDING)
