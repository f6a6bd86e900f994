WITH places AS (SELECT DISTINCT unnest([origin, destination]) AS place FROM warehouse_shipments),
located AS (${located_places})
SELECT date_trunc('quarter', shipment_date)::DATE AS quarter_start,
    a.country AS origin_country, b.country AS destination_country,
    a.country = b.country AS is_domestic, ${failure_counts},
    sum(shipping_cost)::DECIMAL(17, 2) AS total_cost, ${failure_cost} AS failed_shipping_cost
FROM warehouse_shipments
JOIN located AS a ON a.place = origin
JOIN located AS b ON b.place = destination
WHERE shipment_date IS NOT NULL
GROUP BY 1, 2, 3, 4
