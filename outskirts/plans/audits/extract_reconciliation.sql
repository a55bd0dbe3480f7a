WITH sales AS (
    SELECT parcelid, row_number() OVER (PARTITION BY parcelid, if(isfinite(logerror), logerror, NULL)) AS nth
    FROM parcel_transactions
), judged AS (
    SELECT CASE WHEN cohort_id IS NULL THEN 'no_cohort'
                WHEN cohort_id IN (SELECT id FROM cohorts) THEN 'matched'
                ELSE 'unknown_cohort' END AS found
    FROM page_hits
    UNION ALL
    SELECT CASE WHEN nth > 1 THEN 'merged'
                WHEN parcels.parcelid IS NULL THEN 'unknown_parcel'
                WHEN NOT coalesce(isfinite(latitude) AND isfinite(longitude), false) THEN 'unlocated'
                WHEN propertylandusetypeid IN (261, 262, 263, 264, 268, 273, 274, 276, 279) THEN 'extracted'
                ELSE 'other_land_use' END
    FROM sales LEFT JOIN parcels ON sales.parcelid = parcels.parcelid
), outcomes (source_table, outcome) AS (
    SELECT 'page_hits', unnest(['no_cohort', 'unknown_cohort', 'matched'])
    UNION ALL
    SELECT 'parcel_transactions', unnest(['merged', 'unknown_parcel', 'unlocated', 'other_land_use', 'extracted'])
)
SELECT source_table, outcome, count(found) AS n_source,
       if(source_table = 'page_hits' OR outcome = 'extracted', n_source, 0) AS n_saved
FROM outcomes LEFT JOIN judged ON found = outcome
GROUP BY source_table, outcome
