-- Each feed record once, assessed.
WITH raw AS (SELECT DISTINCT * FROM shipment_feed)
FROM (${assessed_rows})
