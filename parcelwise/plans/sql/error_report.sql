WITH sums AS (
    SELECT
        model,
        count(residual) AS row_count,
        sum((round_even(residual * 100, 0) / 100) ** 2) AS sse,
        sum((prediction - mean_actual) ** 2) FILTER (residual IS NOT NULL) AS ess
    FROM (
        SELECT *, avg(actual) FILTER (residual IS NOT NULL) OVER (PARTITION BY model) AS mean_actual
        FROM @scores_by_model
        WHERE model <> 'baseline_mean_predictions'
    )
    GROUP BY ALL
)
SELECT *, ess + sse AS tss, sse / row_count AS mse, sqrt(sse / row_count) AS rmse FROM sums
