SELECT parcelid, logerror, bedrooms, square_feet, x AS scaled_bedrooms, y AS scaled_square_feet,
       z AS scaled_logerror, label
FROM ${sale_clusters}
