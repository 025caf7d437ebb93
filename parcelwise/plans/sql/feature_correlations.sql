WITH long AS (
    SELECT transactionid, name, value
    FROM @sold_parcels
    UNPIVOT INCLUDE NULLS (value FOR name IN (
        logerror, taxvaluedollarcnt, bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, lotsizesquarefeet,
        yearbuilt, latitude, longitude
    ))
)
SELECT
    a.name AS column_a,
    b.name AS column_b,
    count(a.value + b.value) AS row_count,
    if(isnan(corr(a.value, b.value)), NULL, corr(a.value, b.value)) AS correlation
FROM long a
JOIN long b ON a.transactionid = b.transactionid AND a.name < b.name
GROUP BY ALL
