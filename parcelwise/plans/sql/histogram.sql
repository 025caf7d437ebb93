WITH long AS (
    SELECT series, value
    FROM model_scores
    UNPIVOT (value FOR series IN (logerror_actual, linear_predictions, pca_predictions, polynomial_degree_2))
    WHERE isfinite(value)
),
bins AS (
    SELECT series, n::INTEGER AS bin_number, low + (n - 1) * width AS lower_edge, low + n * width AS upper_edge, width
    FROM (
        SELECT series, min(value) AS low, (max(value) - min(value)) / 10 AS width, unnest(range(1, 11)) AS n
        FROM long
        GROUP BY series
    )
    WHERE width > 0 OR n = 1
)
SELECT
    series,
    bin_number,
    lower_edge,
    upper_edge,
    count(*) FILTER (value >= lower_edge AND (value < upper_edge OR bin_number = 10 OR width = 0)) AS value_count
FROM bins
JOIN long USING (series)
GROUP BY ALL
