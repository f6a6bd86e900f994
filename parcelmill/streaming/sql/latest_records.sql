-- The usable record that was sent last, per shipment.
SELECT DISTINCT ON (shipment_id) *
FROM (${cleaned_records})
ORDER BY sent_at DESC, record_id DESC
