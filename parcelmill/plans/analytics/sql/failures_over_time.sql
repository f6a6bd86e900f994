SELECT grain, date_trunc(grain, shipment_date)::DATE AS period_start, ${failure_counts},
    ${failure_rate} AS failure_rate
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter']) AS grain FROM (${reported_rows}))
WHERE year(shipment_date) = 2026
GROUP BY 1, 2
