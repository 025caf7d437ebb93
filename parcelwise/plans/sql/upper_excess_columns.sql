WITH by_parcel AS (
    SELECT
        parcelid,
        map(list(column_name), list(CASE WHEN value IS NOT NULL THEN greatest(value - high, 0) END)) AS excess
    FROM @fenced_values
    GROUP BY ALL
)
SELECT
    parcelid,
    excess['bathroomcnt'] AS bathroomcnt_outliers_upper,
    excess['bedroomcnt'] AS bedroomcnt_outliers_upper,
    excess['calculatedfinishedsquarefeet'] AS calculatedfinishedsquarefeet_outliers_upper,
    excess['lotsizesquarefeet'] AS lotsizesquarefeet_outliers_upper,
    excess['yearbuilt'] AS yearbuilt_outliers_upper,
    excess['garagecarcnt'] AS garagecarcnt_outliers_upper,
    excess['poolcnt'] AS poolcnt_outliers_upper,
    excess['unitcnt'] AS unitcnt_outliers_upper,
    excess['taxvaluedollarcnt'] AS taxvaluedollarcnt_outliers_upper,
    excess['structuretaxvaluedollarcnt'] AS structuretaxvaluedollarcnt_outliers_upper,
    excess['landtaxvaluedollarcnt'] AS landtaxvaluedollarcnt_outliers_upper,
    excess['taxamount'] AS taxamount_outliers_upper,
    excess['lastsaleprice'] AS lastsaleprice_outliers_upper,
    excess['fips'] AS fips_outliers_upper,
    excess['latitude'] AS latitude_outliers_upper,
    excess['longitude'] AS longitude_outliers_upper,
    excess['rawcensustractandblock'] AS rawcensustractandblock_outliers_upper
FROM by_parcel
