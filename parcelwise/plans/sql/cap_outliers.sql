WITH by_parcel AS (
    SELECT
        parcelid,
        map(list(column_name), list(CASE WHEN value IS NOT NULL THEN least(greatest(value, low), high) END)) AS capped
    FROM @fenced_values
    GROUP BY ALL
)
SELECT
    parcelid,
    capped['bathroomcnt'] AS bathroomcnt_capped,
    capped['bedroomcnt'] AS bedroomcnt_capped,
    capped['calculatedfinishedsquarefeet'] AS calculatedfinishedsquarefeet_capped,
    capped['lotsizesquarefeet'] AS lotsizesquarefeet_capped,
    capped['yearbuilt'] AS yearbuilt_capped,
    capped['garagecarcnt'] AS garagecarcnt_capped,
    capped['poolcnt'] AS poolcnt_capped,
    capped['unitcnt'] AS unitcnt_capped,
    capped['taxvaluedollarcnt'] AS taxvaluedollarcnt_capped,
    capped['structuretaxvaluedollarcnt'] AS structuretaxvaluedollarcnt_capped,
    capped['landtaxvaluedollarcnt'] AS landtaxvaluedollarcnt_capped,
    capped['taxamount'] AS taxamount_capped,
    capped['lastsaleprice'] AS lastsaleprice_capped
FROM by_parcel
