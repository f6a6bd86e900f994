SELECT ${silver_columns}
FROM (${ranked_bronze})
WHERE in_silver
