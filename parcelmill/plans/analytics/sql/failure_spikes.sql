WITH days AS (${daily_counts}),
compared AS (
    SELECT today.*, sum(past.failed_shipments) / sum(past.total_shipments) AS p
    FROM days AS today
    JOIN days AS past ON past.carrier = today.carrier
        AND today.full_date - past.full_date BETWEEN 1 AND 28
    GROUP BY ALL
    HAVING sum(past.total_shipments) >= 10 AND p > 0 AND p < 1
),
scored AS (
    SELECT *, total_shipments * p AS expected,
        round((failed_shipments - expected) / nullif(sqrt(expected * (1 - p)), 0), 6) AS score
    FROM compared
),
spikes AS (
    SELECT *, full_date - (row_number() OVER (PARTITION BY carrier ORDER BY full_date))::INT AS run
    FROM scored
    WHERE failed_shipments >= 2 AND score > 3
)
SELECT carrier, min(full_date) AS first_day, max(full_date) AS last_day,
    sum(total_shipments)::BIGINT AS total_shipments,
    sum(failed_shipments)::BIGINT AS failed_shipments,
    sum(expected) AS expected_failures, max(score) AS peak_score
FROM spikes
GROUP BY carrier, run
