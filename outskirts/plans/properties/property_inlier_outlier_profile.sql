WITH labelled AS (SELECT *, ['bedrooms', 'square_feet', 'logerror'] AS names FROM ${sale_clusters})
SELECT * FROM ${segment_profile_rule}
