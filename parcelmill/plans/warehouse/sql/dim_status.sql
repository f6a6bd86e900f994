SELECT md5(coalesce(status, '_dbt_utils_surrogate_key_null_')) AS status_key,
    status
FROM warehouse_shipments
GROUP BY status
