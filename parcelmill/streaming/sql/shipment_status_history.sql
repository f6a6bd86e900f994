WITH starts AS (
    FROM (${cleaned_records})
    QUALIFY status IS DISTINCT FROM
        lag(status) OVER (PARTITION BY shipment_id ORDER BY sent_at, record_id)
)
SELECT shipment_id, (row_number() OVER as_sent)::INT AS version, status, record_id,
    sent_at AS valid_from, lead(sent_at) OVER as_sent AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW as_sent AS (PARTITION BY shipment_id ORDER BY sent_at, record_id)
