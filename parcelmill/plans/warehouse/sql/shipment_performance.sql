SELECT month(shipment_date)::INT AS month, strftime(shipment_date, '%b') AS month_name, carrier,
    ${outcome_figures}
FROM (${reported_rows})
WHERE year(shipment_date) = 2026
GROUP BY ALL
