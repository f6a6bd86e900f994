SELECT delivery_date AS raw_date, parsed_date,
    CASE
        WHEN undated THEN 'missing'
        WHEN date_shape NOT IN ('9999-99-99', '99-99-9999') THEN 'unrecognised'
        WHEN parsed_date IS NULL THEN 'impossible'
        WHEN date_shape = '9999-99-99' THEN 'year_first'
        WHEN date_text[1:2]::INT > 12 THEN 'day_first'
        WHEN day(parsed_date) <= 12 AND day(parsed_date) <> month(parsed_date) THEN 'ambiguous'
        ELSE 'month_first'
    END AS reading,
    count(*) AS row_count
FROM (${ranked_bronze})
GROUP BY ALL
