-- The parcel roll with NaN as null.
SELECT * REPLACE (
    if(isfinite(bathroomcnt), bathroomcnt, NULL) AS bathroomcnt,
    if(isfinite(bedroomcnt), bedroomcnt, NULL) AS bedroomcnt,
    if(isfinite(calculatedfinishedsquarefeet), calculatedfinishedsquarefeet, NULL) AS calculatedfinishedsquarefeet,
    if(isfinite(lotsizesquarefeet), lotsizesquarefeet, NULL) AS lotsizesquarefeet,
    if(isfinite(yearbuilt), yearbuilt, NULL) AS yearbuilt,
    if(isfinite(garagecarcnt), garagecarcnt, NULL) AS garagecarcnt,
    if(isfinite(poolcnt), poolcnt, NULL) AS poolcnt,
    if(isfinite(unitcnt), unitcnt, NULL) AS unitcnt,
    if(isfinite(taxvaluedollarcnt), taxvaluedollarcnt, NULL) AS taxvaluedollarcnt,
    if(isfinite(structuretaxvaluedollarcnt), structuretaxvaluedollarcnt, NULL) AS structuretaxvaluedollarcnt,
    if(isfinite(landtaxvaluedollarcnt), landtaxvaluedollarcnt, NULL) AS landtaxvaluedollarcnt,
    if(isfinite(taxamount), taxamount, NULL) AS taxamount,
    if(isfinite(lastsaleprice), lastsaleprice, NULL) AS lastsaleprice,
    if(isfinite(fips), fips, NULL) AS fips,
    if(isfinite(latitude), latitude, NULL) AS latitude,
    if(isfinite(longitude), longitude, NULL) AS longitude,
    if(isfinite(rawcensustractandblock), rawcensustractandblock, NULL) AS rawcensustractandblock
)
FROM properties_2017
