"""Jobs that evaluate the scores logged by externally trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelwise.functions.expressions import number, stack_rows
from parcelwise.operators import evaluation
from parcelwise.operators.quantiles import compute_quantiles
from parcelwise.operators.sampling import count_occurrences, draw_rows
from parcelwise.sources.tables import LOGGED_MODELS, SCORES, read_table

ACTUAL = "logerror_actual"
BASELINE = "baseline_mean_predictions"
CHOSEN_MODEL = "polynomial_degree_2"

# Diagnostic chart settings: the series compared in the histogram and the sample size of each scatter plot.
HISTOGRAM_SERIES = (
    ACTUAL,
    "linear_predictions",
    "pca_predictions",
    "polynomial_degree_2",
)
SAMPLE_SIZES = {"residuals": 100, "predictions": 300}


def error_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each model's sums of squares and mean errors, with residuals rounded to two decimals."""
    return evaluation.compute_sums_of_squares(
        read_table(spark, source_dir, SCORES), ACTUAL, LOGGED_MODELS
    )


def melt_residuals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpivot the scores to one row per scored sale and model, with its residual and the median baseline."""
    scores = read_table(spark, source_dir, SCORES)
    return _unpivot_predictions(scores, _compute_median_baseline(scores), "score_id")


def sample_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw reproducible samples of ``melt_residuals`` rows for the residual and prediction plots."""
    scores = read_table(spark, source_dir, SCORES)
    # Count duplicates before unpivoting to shuffle only a fifth as many rows.
    distinct_scores = count_occurrences(
        scores, "copies", ["score_id", ACTUAL, *LOGGED_MODELS]
    )
    population = _unpivot_predictions(
        distinct_scores, _compute_median_baseline(scores), "copies", "score_id"
    )
    sampled_df = draw_rows(population, max(SAMPLE_SIZES.values()), copies="copies")
    sample_sizes_sql = stack_rows(
        [(repr(name), size) for name, size in SAMPLE_SIZES.items()],
        "sample_name",
        "size",
    )
    return (
        sampled_df.selectExpr(sample_sizes_sql, "*")
        .where("draw_number <= size")
        .drop("size")
    )


def _compute_median_baseline(scores: DataFrame) -> float | None:
    return compute_quantiles(scores, [BASELINE], [0.5])[BASELINE].values[0]


def _unpivot_predictions(
    scores: DataFrame, baseline: float | None, *keep: str
) -> DataFrame:
    return evaluation.compute_residuals(scores, ACTUAL, LOGGED_MODELS, keep).selectExpr(
        *keep,
        "model AS cols",
        f"actual AS {ACTUAL}",
        "prediction AS vals",
        f"{number(baseline)} AS baseline_prediction",
        "residual",
    )


def histogram(spark: SparkSession, source_dir: str, bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram of the actual errors and three models' predictions."""
    return evaluation.equal_width_histogram(
        read_table(spark, source_dir, SCORES), HISTOGRAM_SERIES, bins
    )


def model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the logged models with the baseline by RMSE and R squared on each split."""
    return evaluation.compare_models(
        read_table(spark, source_dir, SCORES), ACTUAL, [BASELINE, *LOGGED_MODELS]
    )


def split_rmse_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the chosen model's RMSE on each split, relative to a baseline that predicts the training mean."""
    return evaluation.final_readout(
        read_table(spark, source_dir, SCORES), ACTUAL, CHOSEN_MODEL
    ).drop("baseline_rmse")
