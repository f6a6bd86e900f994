-- Aggregates: a group's rows, failures and deliveries, and the cost of the latter two.
${failure_counts},
count(*) FILTER (status = 'Delivered') AS delivered_shipments,
${failure_cost} AS failed_shipping_cost,
(sum(shipping_cost) FILTER (status = 'Delivered'))::DECIMAL(17, 2) AS successful_shipping_cost
