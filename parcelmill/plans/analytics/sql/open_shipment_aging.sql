WITH waiting AS (
    SELECT *, DATE '2027-01-01' - shipment_date AS age
    FROM warehouse_shipments
    WHERE shipment_id IS NOT NULL
    QUALIFY bool_and((status IN ('Pending', 'In Transit')) IS TRUE) OVER (PARTITION BY shipment_id)
        AND row_number() OVER (
            PARTITION BY shipment_id ORDER BY shipment_date, carrier, shipping_cost) = 1
)
SELECT carrier,
    CASE WHEN age < 10 THEN '0-9' WHEN age < 30 THEN '10-29' WHEN age < 90 THEN '30-89' ELSE '90+'
    END AS age_band,
    count(*) AS open_shipments, sum(shipping_cost)::DECIMAL(17, 2) AS open_cost,
    min(shipment_date) AS oldest_shipment_date
FROM waiting
WHERE age >= 0
GROUP BY 1, 2
