SELECT parcelid, taxvaluedollarcnt, bedroomcnt, bathroomcnt, calculatedfinishedsquarefeet, lotsizesquarefeet, yearbuilt
FROM @parcels
WHERE parcelid NOT IN (
    SELECT parcelid
    FROM @fenced_values
    WHERE value NOT BETWEEN low AND high AND column_name IN (
        'taxvaluedollarcnt', 'bedroomcnt', 'bathroomcnt', 'calculatedfinishedsquarefeet', 'lotsizesquarefeet',
        'yearbuilt'
    )
)
