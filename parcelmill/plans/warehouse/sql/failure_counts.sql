-- Aggregates: a group's rows and its failures.
count(*) AS total_shipments, count(*) FILTER (status = 'Failed') AS failed_shipments
