-- One row per logged score and prediction column, with NaN as null.
SELECT
    score_id,
    split_name,
    model,
    if(isfinite(logerror_actual), logerror_actual, NULL) AS actual,
    if(isfinite(logged), logged, NULL) AS prediction,
    actual - prediction AS residual
FROM model_scores
UNPIVOT INCLUDE NULLS (logged FOR model IN (
    baseline_mean_predictions, pca_predictions, polynomial_degree_2, linear_predictions, lars_predictions,
    glm_predictions
))
