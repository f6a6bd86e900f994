-- Each usable feed record once, as a Silver row.
SELECT record_id, sent_at, received_at, ${silver_columns}
FROM (${assessed_records})
WHERE usable
