SELECT parcelid, logerror, bedrooms, square_feet, fips, tax_value, tax_rate FROM ${sale_clusters} WHERE label = -1
