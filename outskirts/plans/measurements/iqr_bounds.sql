SELECT measure, k, q1, q3, q1 - k * (q3 - q1) AS lower_bound, q3 + k * (q3 - q1) AS upper_bound
FROM (SELECT *, unnest([1.5, 3])::DOUBLE AS k FROM ${describe_measurements})
