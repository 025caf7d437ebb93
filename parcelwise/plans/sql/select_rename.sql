SELECT
    transactionid,
    parcelid AS parcel_id,
    taxvaluedollarcnt AS home_value,
    logerror,
    bathroomcnt AS bathroom_count,
    bedroomcnt AS bedroom_count,
    calculatedfinishedsquarefeet AS living_sq_feet,
    fips AS county_by_fips,
    latitude,
    longitude,
    lotsizesquarefeet AS property_sq_feet,
    propertycountylandusecode AS county_zoning_code,
    rawcensustractandblock AS blockgroup_assignment,
    transactiondate AS transaction_date,
    yearbuilt AS year_built
FROM @sold_parcels
