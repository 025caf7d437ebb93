-- One row per parcel and double column, with the column's quartiles and fences.
WITH long AS (
    SELECT parcelid, regionidzip, column_name, value
    FROM @parcels
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, lotsizesquarefeet, yearbuilt, garagecarcnt, poolcnt,
        unitcnt, taxvaluedollarcnt, structuretaxvaluedollarcnt, landtaxvaluedollarcnt, taxamount, lastsaleprice,
        fips, latitude, longitude, rawcensustractandblock
    ))
),
quartiles AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY ALL
)
SELECT
    *,
    q1 - 1.5 * (q3 - q1) AS low,
    q3 + 1.5 * (q3 - q1) AS high,
    column_name NOT IN ('fips', 'latitude', 'longitude', 'rawcensustractandblock') AS is_measure
FROM long
JOIN quartiles USING (column_name)
