WITH warehouse_shipments AS (${silver_shipments}),
counted(layer, source, row_count) AS (VALUES
    ('bronze', NULL, (SELECT count(*) FROM bronze_shipments)),
    ('staging', 'bronze', (SELECT count(*) FROM (${stage_shipments}))),
    ('silver', 'staging', (SELECT count(*) FROM warehouse_shipments)),
    ('gold', 'silver', (SELECT count(*) FROM (${fact_shipments}))),
    ('quarantine', NULL, (SELECT count(*) FROM (${quarantine_shipments})))
)
SELECT this.layer, this.row_count, previous.row_count - this.row_count AS rows_lost,
    this.row_count / (SELECT nullif(count(*), 0) FROM bronze_shipments) AS share_of_bronze
FROM counted AS this LEFT JOIN counted AS previous ON previous.layer = this.source
