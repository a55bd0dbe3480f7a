WITH features AS (SELECT *, 0 AS part, 0.1 AS eps, 20 AS min_samples FROM ${customer_points})
SELECT * FROM ${density_rule}
