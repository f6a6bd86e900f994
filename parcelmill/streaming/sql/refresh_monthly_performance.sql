SELECT date_trunc('month', shipment_date)::DATE AS month_start, carrier, ${outcome_figures}
FROM (${upsert_latest_status})
WHERE shipment_date IS NOT NULL AND status IS NOT NULL AND carrier IS NOT NULL
GROUP BY 1, 2
