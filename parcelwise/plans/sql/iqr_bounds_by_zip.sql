SELECT
    regionidzip,
    column_name,
    count(value) AS value_count,
    q1 - 1.5 * (q3 - q1) AS lower_bound,
    q3 + 1.5 * (q3 - q1) AS upper_bound,
    count(*) FILTER (value < q1 - 1.5 * (q3 - q1)) AS lower_outliers,
    count(*) FILTER (value > q3 + 1.5 * (q3 - q1)) AS upper_outliers
FROM (
    SELECT
        regionidzip,
        column_name,
        value,
        quantile_cont(value, 0.25) OVER (PARTITION BY regionidzip, column_name) AS q1,
        quantile_cont(value, 0.75) OVER (PARTITION BY regionidzip, column_name) AS q3
    FROM @parcels
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        taxvaluedollarcnt, calculatedfinishedsquarefeet, lotsizesquarefeet
    ))
    WHERE regionidzip IS NOT NULL
)
GROUP BY regionidzip, column_name, q1, q3
