WITH long AS (
    SELECT parcelid, split_name, name, value
    FROM (
        SELECT
            parcelid, split_name, calculatedfinishedsquarefeet AS living, lotsizesquarefeet AS lot, yearbuilt AS built
        FROM @parcels
        JOIN @parcel_splits USING (parcelid)
    )
    UNPIVOT INCLUDE NULLS (value FOR name IN (living, lot, built))
),
figures AS (
    SELECT name, min(value) AS low, max(value) AS high, avg(value) AS mean, stddev_pop(value) AS deviation
    FROM long
    WHERE split_name = 'train'
    GROUP BY ALL
),
scaled AS (
    SELECT
        *,
        CASE WHEN low = high THEN value - value ELSE (value - low) / (high - low) END AS minmax,
        CASE WHEN low = high THEN value - value ELSE (value - mean) / deviation END AS standard
    FROM long
    LEFT JOIN figures USING (name)
)
SELECT
    parcelid,
    split_name,
    max(minmax) FILTER (name = 'living') AS living_minmax,
    max(standard) FILTER (name = 'living') AS living_standard,
    max(minmax) FILTER (name = 'lot') AS lot_minmax,
    max(standard) FILTER (name = 'lot') AS lot_standard,
    max(minmax) FILTER (name = 'built') AS year_minmax,
    max(standard) FILTER (name = 'built') AS year_standard
FROM scaled
GROUP BY ALL
