WITH arrived AS (
    SELECT received_at,
        unnest(['dim_carrier', 'dim_status', 'dim_status_reason', 'dim_location', 'dim_location'])
            AS model,
        unnest([carrier, status, status_reason, origin, destination]) AS member
    FROM (${cleaned_records})
),
known AS (
    SELECT
        unnest(['dim_carrier', 'dim_status', 'dim_status_reason', 'dim_location', 'dim_location'])
            AS model,
        unnest([carrier, status, status_reason, origin, destination]) AS member
    FROM warehouse_shipments
),
places AS (SELECT *, member AS place FROM arrived ANTI JOIN known USING (model, member))
SELECT model, member, if(model = 'dim_location', location_key, md5(member)) AS member_key,
    min(received_at) AS first_received_at
FROM (${located_places})
WHERE member IS NOT NULL
GROUP BY ALL
