WITH uses AS (
    SELECT place, count(*) FILTER (role = 'origin') AS origin_rows,
        count(*) FILTER (role = 'destination') AS destination_rows
    FROM warehouse_shipments UNPIVOT (place FOR role IN (origin, destination))
    GROUP BY place
)
SELECT place, count(location_key) AS match_count, count(DISTINCT location_key) AS distinct_keys,
    origin_rows, destination_rows
FROM uses LEFT JOIN (${dim_location}) ON place IN (city, city || ', ' || country)
GROUP BY ALL
HAVING match_count <> 1
