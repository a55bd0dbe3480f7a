WITH labelled AS (SELECT *, ['frozen', 'region', 'delicassen'] AS names FROM ${customer_clusters})
SELECT * FROM ${segment_profile_rule}
