SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date,
    2026 AS year, quarter(full_date)::INT AS quarter,
    strftime(full_date, '%m')::INT AS month, strftime(full_date, '%b') AS month_name,
    strftime(full_date, '%V')::INT AS week_of_year, strftime(full_date, '%d')::INT AS day_of_month,
    strftime(full_date, '%w')::INT AS day_of_week, strftime(full_date, '%a') AS day_name,
    isodow(full_date) > 5 AS is_weekend,
    (SELECT count(*) FROM warehouse_shipments WHERE shipment_date = full_date) AS dispatched,
    (SELECT count(*) FROM warehouse_shipments WHERE delivery_date = full_date) AS closed
FROM (SELECT DATE '2026-01-01' + range::INT AS full_date FROM range(365))
