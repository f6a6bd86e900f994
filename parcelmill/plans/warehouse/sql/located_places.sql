-- The rows of `places`, with the location that each `place` stands for.
SELECT *,
    string_split(place, ',')[1] AS city,
    trim(string_split(place || ',', ',')[2], ' ') AS stated_country,
    if(stated_country = '', city, stated_country) AS country,
    md5(coalesce(city || '-' || stated_country,
        '_dbt_utils_surrogate_key_null_-_dbt_utils_surrogate_key_null_')) AS location_key
FROM places
