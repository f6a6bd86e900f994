SELECT repaired_id AS shipment_id, id_rank AS duplicate_rank,
    count(*) OVER (PARTITION BY repaired_id) AS occurrences, occurrences > 1 AS is_duplicate,
    shipment_date, status, carrier
FROM (${ranked_bronze})
