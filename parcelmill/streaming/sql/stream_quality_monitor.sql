SELECT sent_at::DATE AS sent_day, count(*) AS records,
    count(*) FILTER (invalid_id) AS invalid_id_records,
    count(*) FILTER (missing_date) AS missing_date_records,
    count(*) FILTER (invalid_id OR missing_date) AS bad_records,
    count(*) FILTER (received_at > sent_at + INTERVAL 24 HOUR) AS late_records,
    10 * bad_records > records AS is_alert
FROM (${assessed_records})
GROUP BY 1
