-- Assessed Bronze rows with their rank within the repaired id, and the layers that they reach.
WITH raw AS (FROM bronze_shipments),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY repaired_id ORDER BY ${raw_row_order}) AS id_rank
    FROM (${assessed_rows})
)
SELECT *,
    (id_rank = min(id_rank) FILTER (eligible) OVER (PARTITION BY repaired_id)) IS TRUE
        AS in_staging,
    in_staging AND NOT invalid_id AS in_silver,
    missing_date OR invalid_id OR id_rank > 1 AS in_quarantine
FROM ranked
