WITH places AS (SELECT DISTINCT unnest([origin, destination]) AS place FROM warehouse_shipments)
SELECT location_key, city, country FROM (${located_places})
