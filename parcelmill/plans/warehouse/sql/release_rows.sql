-- Every row of the eight models, as text.
SELECT 'dim_carrier' AS model, to_json(t)::VARCHAR AS content FROM (${dim_carrier}) AS t
UNION ALL SELECT 'dim_status', to_json(t)::VARCHAR FROM (${dim_status}) AS t
UNION ALL SELECT 'dim_status_reason', to_json(t)::VARCHAR FROM (${dim_status_reason}) AS t
UNION ALL SELECT 'dim_location', to_json(t)::VARCHAR FROM (${dim_location}) AS t
UNION ALL SELECT 'dim_date', range::VARCHAR FROM range(365)
UNION ALL SELECT 'fact_shipments', to_json(t)::VARCHAR FROM (${fact_shipments}) AS t
UNION ALL SELECT 'carrier_failure_summary', to_json(t)::VARCHAR
FROM (${carrier_failure_summary}) AS t
UNION ALL SELECT 'shipment_performance', to_json(t)::VARCHAR FROM (${shipment_performance}) AS t
