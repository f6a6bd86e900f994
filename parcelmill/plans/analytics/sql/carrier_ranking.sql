SELECT carrier, ${failure_counts}, ${failure_rate} AS failure_rate,
    (dense_rank() OVER (ORDER BY failure_rate DESC))::INT AS failure_rank
FROM (${reported_rows})
GROUP BY carrier
