WITH long AS @scores_by_model
SELECT
    score_id,
    model AS cols,
    actual AS logerror_actual,
    prediction AS vals,
    (SELECT median(prediction) FROM long WHERE model = 'baseline_mean_predictions') AS baseline_prediction,
    residual
FROM long
WHERE model <> 'baseline_mean_predictions'
