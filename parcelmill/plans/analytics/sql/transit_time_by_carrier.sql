SELECT carrier, month_start, len(days) AS delivered_shipments, list_avg(days) AS mean_days,
    days[(len(days) * 50 + 99) // 100] AS median_days,
    days[(len(days) * 90 + 99) // 100] AS p90_days,
    days[(len(days) * 99 + 99) // 100] AS p99_days,
    days[-1] AS max_days
FROM (
    SELECT carrier, date_trunc('month', shipment_date)::DATE AS month_start,
        list_sort(list((delivery_date - shipment_date)::INT)) AS days
    FROM warehouse_shipments
    WHERE status = 'Delivered' AND carrier IS NOT NULL AND delivery_date >= shipment_date
    GROUP BY 1, 2
)
