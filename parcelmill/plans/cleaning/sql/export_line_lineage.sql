WITH lines AS (${parsed_lines}),
raw AS (FROM lines WHERE line_kind = 'record'),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY repaired_id ORDER BY ${raw_row_order}, file_name, line_no) AS id_rank
    FROM (${assessed_rows})
),
routed AS (
    SELECT *, missing_date OR invalid_id OR id_rank > 1 AS in_quarantine,
        id_rank = min(id_rank) FILTER (usable) OVER (PARTITION BY repaired_id) AS in_silver
    FROM ranked
)
SELECT line_id, file_name, line_no, repaired_id AS shipment_id,
    if(in_silver, if(in_quarantine, 'both', 'silver'), if(in_quarantine, 'quarantine', 'neither'))
        AS fate
FROM routed
UNION ALL
SELECT line_id, file_name, line_no, NULL, line_kind FROM lines WHERE line_kind <> 'record'
