WITH chosen AS (
    SELECT
        parcelid, taxvaluedollarcnt, bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, fips, latitude, longitude,
        lotsizesquarefeet, propertycountylandusecode, rawcensustractandblock, yearbuilt
    FROM @parcels
),
dense AS (
    SELECT parcelid
    FROM @parcel_cells
    WHERE column_name IN (
        'parcelid', 'taxvaluedollarcnt', 'bathroomcnt', 'bedroomcnt', 'calculatedfinishedsquarefeet', 'fips',
        'latitude', 'longitude', 'lotsizesquarefeet', 'propertycountylandusecode', 'rawcensustractandblock', 'yearbuilt'
    )
    GROUP BY ALL
    HAVING count_if(filled) >= floor(0.8 * count(*))
)
SELECT * FROM chosen JOIN dense USING (parcelid)
