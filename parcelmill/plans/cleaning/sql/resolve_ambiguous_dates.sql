WITH two_way AS (
    SELECT *, try_strptime(date_text, '%d-%m-%Y')::DATE AS swapped_date
    FROM (${ranked_bronze})
    WHERE date_shape = '99-99-9999' AND date_text[1:2] <> date_text[4:5]
        AND date_text[1:2] BETWEEN '01' AND '12' AND date_text[4:5] BETWEEN '01' AND '12'
)
SELECT shipment_id, shipment_date, delivery_date AS raw_date, parsed_date AS default_date,
    CASE
        WHEN least(parsed_date, swapped_date) >= shipment_date THEN least(parsed_date, swapped_date)
        WHEN swapped_date >= shipment_date THEN swapped_date
        ELSE parsed_date
    END AS resolved_date,
    resolved_date IS DISTINCT FROM default_date AS is_changed
FROM two_way
