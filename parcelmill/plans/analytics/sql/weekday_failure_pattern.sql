SELECT date_role, dayofweek(role_date)::INT AS day_of_week, strftime(role_date, '%a') AS day_name,
    isodow(role_date) > 5 AS is_weekend, ${failure_counts}, ${failure_rate} AS failure_rate
FROM (
    SELECT status, unnest(['shipment', 'delivery']) AS date_role,
        unnest([shipment_date, delivery_date]) AS role_date
    FROM (${reported_rows})
)
WHERE year(role_date) = 2026
GROUP BY 1, 2, 3, 4
