-- The rows of `raw`, with what the standard rules make of each.
SELECT *,
    upper(if(
        regexp_full_match(shipment_id, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
            AND try_cast(regexp_extract(shipment_id, '[+-]?[0-9]+') AS DOUBLE)
                BETWEEN -2147483648 AND 2147483647,
        'S', '') || trim(shipment_id, ' ')) AS repaired_id,
    (length(repaired_id) BETWEEN 8 AND 9
        AND regexp_full_match(repaired_id, 'S[[:space:]]*[+-]?[0-9]+[[:space:]]*')
    ) IS NOT TRUE AS invalid_id,
    coalesce(delivery_date, '') IN ('', 'UNKNOWN', 'NULL') AS undated,
    (undated AND upper(trim(status, ' ')) IN ('DELIVERED', 'FAILED', 'RETURNED')) IS TRUE
        AS missing_date,
    coalesce(
        ['Delivered', 'Failed', 'Returned', 'Pending', 'In Transit', 'Cancelled'][list_position(
            ['DELIVERED', 'FAILED', 'RETURNED', 'PENDING', 'IN_TRANSIT', 'CANCELLED'],
            upper(status))],
        status) AS status_label,
    (status_label IN ('Pending', 'In Transit', 'Cancelled')
        OR (status_label IN ('Delivered', 'Failed', 'Returned') AND NOT undated)
    ) IS TRUE AS eligible,
    eligible AND NOT invalid_id AS usable,
    replace(delivery_date, '/', '-') AS date_text,
    regexp_replace(date_text, '[0-9]', '9', 'g') AS date_shape,
    CASE
        WHEN contains(date_text, '0000') THEN NULL
        WHEN date_shape = '9999-99-99' THEN try_strptime(date_text, '%Y-%m-%d')
        WHEN date_shape = '99-99-9999'
            THEN coalesce(try_strptime(date_text, '%m-%d-%Y'), try_strptime(date_text, '%d-%m-%Y'))
    END::DATE AS parsed_date
FROM raw
