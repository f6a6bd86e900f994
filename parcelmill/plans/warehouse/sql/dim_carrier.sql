SELECT md5(coalesce(carrier, '_dbt_utils_surrogate_key_null_')) AS carrier_key,
    carrier
FROM warehouse_shipments
GROUP BY carrier
