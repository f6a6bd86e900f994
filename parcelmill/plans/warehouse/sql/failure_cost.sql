-- An aggregate: the cost of a group's failures.
(sum(shipping_cost) FILTER (status = 'Failed'))::DECIMAL(17, 2)
