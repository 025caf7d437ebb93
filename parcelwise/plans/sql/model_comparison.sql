SELECT
    model,
    split_name,
    count(residual) AS row_count,
    sqrt(avg(residual ** 2)) AS rmse,
    1 - avg(residual ** 2) / nullif(var_pop(actual) FILTER (residual IS NOT NULL), 0) AS r2
FROM @scores_by_model
WHERE split_name IS NOT NULL
GROUP BY ALL
