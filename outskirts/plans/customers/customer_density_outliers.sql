SELECT id AS customer_id, a AS frozen, b AS region, c AS delicassen, x AS scaled_frozen, y AS scaled_region,
       z AS scaled_delicassen, label
FROM ${customer_clusters}
