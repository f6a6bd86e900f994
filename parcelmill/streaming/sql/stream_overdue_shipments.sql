WITH firsts AS (
    SELECT DISTINCT ON (shipment_id) *,
        min(sent_at) FILTER (status NOT IN ('Pending', 'In Transit'))
            OVER (PARTITION BY shipment_id) AS closed_at
    FROM (${cleaned_records})
    ORDER BY sent_at, record_id
)
SELECT shipment_id, carrier, sent_at AS opened_at, sent_at + INTERVAL 216 HOUR AS due_at, closed_at
FROM firsts
WHERE status IN ('Pending', 'In Transit') AND (closed_at <= due_at) IS NOT TRUE
    AND due_at < (SELECT max(sent_at) FROM shipment_feed)
