SELECT shipment_id AS raw_id, repaired_id,
    if(invalid_id, 'INVALID_FORMAT', 'VALID') AS quality_flag, count(*) AS row_count
FROM (${ranked_bronze})
WHERE invalid_id OR shipment_id <> repaired_id
GROUP BY ALL
