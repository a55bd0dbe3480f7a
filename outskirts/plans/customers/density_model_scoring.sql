WITH features AS (SELECT *, 0 AS part, 0.1 AS eps, 20 AS min_samples FROM ${customer_points} WHERE is_earlier)
SELECT customer_id, coalesce(min(core.label), -1) AS label, min(core.label) IS NULL AS is_outlier
FROM ${fitted_scaler_apply}
LEFT JOIN (SELECT * FROM ${density_rule} WHERE is_core) core
  ON sqrt(pow(scaled_frozen - x, 2) + pow(scaled_region - y, 2) + pow(scaled_delicassen - z, 2)) <= 0.1 + 1e-9
GROUP BY customer_id
