WITH revised AS (
    SELECT * REPLACE (
        CASE upper(trim(status, ' '))
            WHEN 'IN_TRANSIT' THEN 'In Transit'
            WHEN 'IN TRANSIT' THEN trim(status, ' ')
            ELSE upper(trim(status, ' ')[1]) || lower(trim(status, ' ')[2:])
        END AS status_label,
        if(date_shape = '99-99-9999' AND NOT contains(delivery_date, '/')
                AND parsed_date IS NOT NULL,
            coalesce(try_strptime(date_text, '%d-%m-%Y')::DATE, parsed_date),
            parsed_date) AS parsed_date)
    FROM (${ranked_bronze})
),
kept AS (
    FROM revised
    WHERE NOT invalid_id AND (status_label IN ('Pending', 'In Transit', 'Cancelled', 'Returned')
        OR (status_label IN ('Delivered', 'Failed') AND NOT undated))
    QUALIFY id_rank = min(id_rank) OVER (PARTITION BY repaired_id)
),
earlier AS (${silver_shipments}),
differing AS (SELECT ${silver_columns} FROM kept EXCEPT FROM earlier)
SELECT shipment_id, if(earlier.status IS NULL, 'added', 'changed') AS change_kind,
    earlier.status AS old_status, differing.status AS new_status,
    earlier.delivery_date AS old_delivery_date, differing.delivery_date AS new_delivery_date
FROM differing LEFT JOIN earlier USING (shipment_id)
