SELECT
    model,
    split_name,
    count(residual) AS score_count,
    avg(residual) AS mean_residual,
    sqrt(avg(residual ** 2)) AS rmse
FROM (SELECT DISTINCT * FROM @scores_by_model)
WHERE split_name IS NOT NULL AND model <> 'baseline_mean_predictions'
GROUP BY ALL
