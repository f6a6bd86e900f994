SELECT status AS raw_status, status_label, count(*) AS row_count,
    count(*) FILTER (eligible) AS eligible_rows, count(*) FILTER (missing_date) AS missing_date_rows
FROM (${ranked_bronze})
GROUP BY ALL
