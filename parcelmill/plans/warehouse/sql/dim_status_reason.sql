SELECT md5(coalesce(status_reason, '_dbt_utils_surrogate_key_null_')) AS status_reason_key,
    status_reason
FROM warehouse_shipments
GROUP BY status_reason
