-- An aggregate: the percentage of failures, rounded twice in whole-number arithmetic.
((((2000000 * count(*) FILTER (status = 'Failed') + count(*)) // nullif(2 * count(*), 0) + 50)
    // 100) * 0.01)::DECIMAL(5, 2)
