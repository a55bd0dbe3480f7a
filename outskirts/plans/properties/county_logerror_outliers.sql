SELECT parcelid, logerror, fips, (logerror - avg(logerror) OVER w) / stddev_pop(logerror) OVER w AS z
FROM ${property_features}
WINDOW w AS (PARTITION BY fips)
QUALIFY min(logerror) OVER w < max(logerror) OVER w AND abs(z) + 1e-9 >= 3
