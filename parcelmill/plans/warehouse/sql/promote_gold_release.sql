WITH updated AS MATERIALIZED (SELECT * EXCLUDE (record_id) FROM (${upsert_latest_status})),
occurrences AS (
    SELECT model, count(*) FILTER (NOT is_new) AS o, count(*) FILTER (is_new) AS n
    FROM (
        SELECT *, false AS is_new FROM (${release_rows})
        UNION ALL
        SELECT *, true FROM (WITH warehouse_shipments AS (FROM updated) FROM (${release_rows}))
    )
    GROUP BY model, content
),
broken AS MATERIALIZED (
    SELECT model, count(*)::INT AS checks
    FROM (${gold_checks}) AS earlier
    JOIN (WITH warehouse_shipments AS (FROM updated) FROM (${gold_checks})) AS later
    USING (model, column_name, check_name)
    WHERE earlier.verdict = 'pass' AND later.verdict = 'error'
    GROUP BY model
),
compared AS (
    SELECT model, coalesce(sum(o), 0)::BIGINT AS old_rows, coalesce(sum(n), 0)::BIGINT AS new_rows,
        sum(greatest(n - o, 0))::BIGINT AS rows_added,
        sum(greatest(o - n, 0))::BIGINT AS rows_removed
    FROM (SELECT model FROM (${build_gold_layer})) LEFT JOIN occurrences USING (model)
    GROUP BY model
),
decided AS (
    SELECT compared.*, coalesce(checks, 0) AS broken_checks,
        count(checks) OVER () = 0 AS is_promoted
    FROM compared LEFT JOIN broken USING (model)
)
SELECT *, if(is_promoted, new_rows, old_rows) AS prod_rows FROM decided
