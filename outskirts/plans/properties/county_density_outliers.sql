WITH features AS (
    SELECT *, fips AS part, (parcelid, logerror) AS id, bedrooms AS a, square_feet AS b, logerror AS c,
           0.1 AS eps, 20 AS min_samples
    FROM ${property_features}
)
SELECT parcelid, logerror, fips, label FROM ${density_rule}
