WITH cut_offs AS (
    SELECT range::DATE AS known_on FROM range(DATE '2026-02-01', DATE '2027-01-02', INTERVAL 1 MONTH)
),
states AS (
    SELECT DISTINCT ON (known_on, shipment_id) *
    FROM cut_offs JOIN (${cleaned_records}) ON received_at < known_on
    ORDER BY sent_at DESC, record_id DESC
),
figures AS (
    SELECT known_on, date_trunc('month', shipment_date)::DATE AS month_start, carrier,
        count(*) AS total, count(*) FILTER (status IN ('Pending', 'In Transit')) AS open,
        count(*) FILTER (status = 'Failed') AS failed
    FROM states WHERE carrier IS NOT NULL AND shipment_date IS NOT NULL
    GROUP BY ALL
),
earlier AS (SELECT * REPLACE ((known_on + INTERVAL 1 MONTH)::DATE AS known_on) FROM figures)
SELECT known_on, month_start, carrier, coalesce(figures.total, 0) AS total_shipments,
    coalesce(figures.open, 0) AS open_shipments, coalesce(figures.failed, 0) AS failed_shipments,
    total_shipments - coalesce(earlier.total, 0) AS total_change,
    failed_shipments - coalesce(earlier.failed, 0) AS failed_change
FROM figures FULL JOIN earlier USING (known_on, month_start, carrier)
WHERE known_on <= DATE '2027-01-01'
