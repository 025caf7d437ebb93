WITH scored AS (SELECT * FROM @scores_by_model WHERE model = 'polynomial_degree_2' AND residual IS NOT NULL),
labels (split_name, label) AS (VALUES ('train', 'Train'), ('validate', 'Validate'), ('test', 'Final (test)')),
baseline AS (
    SELECT 'Baseline' AS label, count(*) AS row_count, stddev_pop(actual) AS rmse FROM scored WHERE split_name = 'train'
),
lines AS (
    SELECT * FROM baseline
    UNION ALL
    SELECT label, count(residual), sqrt(avg(residual ** 2)) FROM labels LEFT JOIN scored USING (split_name) GROUP BY ALL
)
SELECT *, (rmse - (SELECT rmse FROM baseline)) / nullif((SELECT rmse FROM baseline), 0) AS relative_diff FROM lines
