WITH numbers AS (
    SELECT parcelid, if(isfinite(COLUMNS(* EXCLUDE (parcelid))), COLUMNS(* EXCLUDE (parcelid)), NULL)
    FROM (SELECT * EXCLUDE (propertycountylandusecode, propertyzoningdesc) FROM parcels)
), texts AS (
    SELECT parcelid, propertycountylandusecode, propertyzoningdesc FROM parcels
), sales AS (
    SELECT parcelid, if(isfinite(logerror), logerror, NULL) AS logerror, max(transactiondate) AS transactiondate
    FROM parcel_transactions
    GROUP BY 1, 2
)
SELECT * FROM parcels WHERE false
UNION ALL BY NAME
SELECT *,
       (SELECT description FROM property_codes WHERE kind = 'airconditioning' AND code = airconditioningtypeid)
           AS airconditioningdesc,
       (SELECT description FROM property_codes WHERE kind = 'architecturalstyle' AND code = architecturalstyletypeid)
           AS architecturalstyledesc,
       (SELECT description FROM property_codes WHERE kind = 'buildingclass' AND code = buildingclasstypeid)
           AS buildingclassdesc,
       (SELECT description FROM property_codes WHERE kind = 'heatingorsystem' AND code = heatingorsystemtypeid)
           AS heatingorsystemdesc,
       (SELECT description FROM property_codes WHERE kind = 'propertylanduse' AND code = propertylandusetypeid)
           AS propertylandusedesc,
       (SELECT description FROM property_codes WHERE kind = 'story' AND code = storytypeid)
           AS storydesc,
       (SELECT description FROM property_codes WHERE kind = 'typeconstruction' AND code = typeconstructiontypeid)
           AS typeconstructiondesc
FROM numbers JOIN texts USING (parcelid) JOIN sales USING (parcelid)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND propertylandusetypeid IN (261, 262, 263, 264, 268, 273, 274, 276, 279)
