SELECT date_trunc('month', shipment_date)::DATE AS month_start, trim(carrier, ' ') AS carrier,
    count(*) AS total_rows,
    count(*) FILTER (missing_date) AS missing_date_rows,
    count(*) FILTER (invalid_id) AS invalid_id_rows,
    count(*) FILTER (id_rank > 1) AS duplicate_rows,
    count(*) FILTER (in_quarantine) AS quarantined_rows,
    quarantined_rows / total_rows AS quarantine_share
FROM (${ranked_bronze})
GROUP BY 1, 2
