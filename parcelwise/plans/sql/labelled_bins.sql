SELECT
    parcelid,
    yearbuilt AS year_built,
    CASE
        WHEN yearbuilt > 2015 THEN NULL
        WHEN yearbuilt > 1976 THEN 'New Century'
        WHEN yearbuilt > 1959 THEN 'Late 20th Century'
        WHEN yearbuilt > 1949 THEN 'Mid 20th Century'
        WHEN yearbuilt >= 1907 THEN 'Early 20th Century'
    END AS era
FROM @parcels
