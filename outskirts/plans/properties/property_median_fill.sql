WITH known AS (
    SELECT parcelid, if(isfinite(lotsizesquarefeet), lotsizesquarefeet, NULL) AS lot,
           if(isfinite(buildingqualitytypeid), buildingqualitytypeid, NULL) AS grade,
           if(isfinite(unitcnt), unitcnt, NULL) AS units
    FROM parcels
)
SELECT parcelid, coalesce(lot, median(lot) OVER ()) AS lotsizesquarefeet,
       coalesce(grade, median(grade) OVER ()) AS buildingqualitytypeid, coalesce(units, 1) AS unitcnt,
       (lot IS DISTINCT FROM lotsizesquarefeet)::INT + (grade IS DISTINCT FROM buildingqualitytypeid)::INT
       + (units IS NULL)::INT AS n_filled
FROM known
