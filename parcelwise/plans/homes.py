"""Jobs that each run the study pipeline up to a specific stage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from parcelwise.functions.expressions import quoted
from parcelwise.operators.columns import select_columns
from parcelwise.operators.encoding import Indicators
from parcelwise.operators.evaluation import evaluate_mean_baseline
from parcelwise.operators.filters import within
from parcelwise.operators.sampling import SPLIT_COLUMN, TRAIN, VALIDATE, filter_splits
from parcelwise.sources.workspace import Workspace
from parcelwise.study import settings
from parcelwise.study.preparation import (
    add_month_and_age,
    add_quarters,
    prepare_sets,
    review_ranges,
)
from parcelwise.study.runner import HighValueStudy, SavedStudy, Study
from parcelwise.study.settings import SALE_ID, SEGMENTATIONS, TARGET

_BINNED_COLUMNS = ("home_age_binned", "living_sqfeet_binned")


def clean_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the extract: drop sparse rows and undersized homes, then select, rename and cast the 14 study columns."""
    return Study(spark, source_dir, store=()).cleaned


def range_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the fixed outlier bounds with bounds recomputed from the cleaned homes."""
    return review_ranges(clean_table(spark, source_dir))


def prepare_homes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove outliers from the cleaned homes, and write the training, validation and test sets with their sizes."""
    return (
        Study(spark, source_dir, output_dir, store=["prepared", "set_sizes"])
        .run()
        .prepared
    )


def baseline_rmse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the baseline RMSE of predicting the mean on the training and validation sets."""
    return evaluate_mean_baseline(
        filter_splits(prepare_sets(clean_table(spark, source_dir)), TRAIN, VALIDATE),
        TARGET,
    )


def impute_homes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute all splits with regressions fitted on the training set, and write them and the remaining null counts."""
    imputed = (
        Study(spark, source_dir, output_dir, store=["imputer", "filled", "nulls_left"])
        .run()
        .filled
    )
    base_columns = [SALE_ID, "parcel_id", SPLIT_COLUMN, "transaction_month", TARGET]
    return select_columns(
        imputed, [*base_columns, *settings.IMPUTED_COLUMNS, "filled_count"]
    )


def impute_holdout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count remaining nulls per column in the holdout sets after applying the imputer fitted on the training set."""
    return Study(spark, source_dir, store=()).nulls_left


def bin_homes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each prepared home its building era, size band and sale quarter."""
    study = Study(spark, source_dir, store=())
    binned = study.bands.transform(prepare_sets(study.cleaned))
    return add_quarters(
        select_columns(
            binned,
            [SALE_ID, SPLIT_COLUMN, "transaction_month", TARGET, *_BINNED_COLUMNS],
        )
    )


def encode_homes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode seven columns using training set levels, write all splits, and return a bit string per row."""
    study = Study(spark, source_dir, output_dir, store=())
    homes = add_quarters(study.bands.transform(study.prepared))
    indicators = Indicators.fit(
        filter_splits(homes, TRAIN), settings.CATEGORICAL_COLUMNS
    )
    encoded = _write_encoded(study.workspace, homes, indicators)
    bit_strings = encoded.selectExpr(
        SALE_ID,
        SPLIT_COLUMN,
        f"{_bit_string_sql(indicators.names())} AS indicator_bits",
    )
    return bit_strings.withColumn(
        "true_count", expr("length(replace(indicator_bits, '0'))")
    )


def _write_encoded(
    workspace: Workspace, homes: DataFrame, indicators: Indicators
) -> DataFrame:
    indicators.save(workspace.spark, workspace.path("indicators"))
    return workspace.write("encoded", indicators.transform(homes), [SPLIT_COLUMN])


def _bit_string_sql(indicator_columns: Sequence[str]) -> str:
    return (
        "concat("
        + ", ".join(f"IF({quoted(name)}, '1', '0')" for name in indicator_columns)
        + ")"
    )


def hypothesis_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test whether log error differs by sale month, home size or building era in the training set."""
    return Study(spark, source_dir, store=()).hypothesis_tests


def cluster_segments(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the month, era and size clusterings on the training set, save them, and assign clusters to every home."""
    segments = Study(spark, source_dir, output_dir, store=["segmenter"]).segments
    features = [name for spec in SEGMENTATIONS.values() for name in spec.measures]
    return select_columns(
        segments,
        [
            SALE_ID,
            SPLIT_COLUMN,
            TARGET,
            "transaction_month",
            *features,
            *_BINNED_COLUMNS,
            *SEGMENTATIONS,
        ],
    )


def cluster_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label each cluster with its characteristic month, era or size band, its size and its mean log error."""
    return Study(spark, source_dir, store=()).cluster_profile


def one_hot_clusters(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode six columns and the cluster IDs, write the unimputed splits, and return bit strings per row."""
    study = Study(spark, source_dir, output_dir, store=["segmenter"])
    unimputed = study.bands.transform(study.prepared)
    category_indicators = Indicators.fit(
        filter_splits(unimputed, TRAIN), settings.CATEGORICALS_ENCODED_WITH_CLUSTERS
    )
    indicators = Indicators(
        category_indicators.levels | study.segmenter.indicators().levels
    )
    # Clusters are assigned on imputed values. Keep the original values in a struct to avoid a join.
    segments = study.segmenter.transform(
        study.imputer.transform(unimputed.withColumn("unfilled", struct("*")))
    )
    encoded = _write_encoded(
        study.workspace, segments.select("unfilled.*", *SEGMENTATIONS), indicators
    )
    return encoded.selectExpr(
        SALE_ID,
        SPLIT_COLUMN,
        *(
            f"instr({_bit_string_sql(indicators.names([name]))}, '1') - 1 AS {name}"
            for name in SEGMENTATIONS
        ),
        f"{_bit_string_sql(indicators.names(settings.CATEGORICALS_ENCODED_WITH_CLUSTERS))} AS category_bits",
        f"{_bit_string_sql(indicators.names(list(SEGMENTATIONS)))} AS cluster_bits",
    )


def rank_cluster_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select the 15 cluster indicators that best predict log error, using recursive feature elimination."""
    return Study(spark, source_dir, store=()).feature_ranks


def train_and_compare_models(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save five regressions on the selected cluster features.

    Each is compared with the mean baseline on the training and validation sets.
    """
    return Study(
        spark, source_dir, output_dir, store=["models", "predictions"]
    ).model_comparison


def final_model_readout(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the degree-2 model on the test set, and write its predictions and its error against the baseline."""
    return Study(
        spark, source_dir, output_dir, store=["test_predictions", "final_readout"]
    ).final_readout


def run_whole_study(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run and save every stage in two runs: acquisition, then analysis resumed from the saved extract."""
    acquisition_run = Study(spark, source_dir, output_dir, resume=True).run(
        until="extract"
    )
    return (
        Study(spark, source_dir, acquisition_run.workspace.root, resume=True)
        .run()
        .overview()
    )


def score_with_saved_study(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload the fitted study, then write predictions for every cleaned home, including outliers."""
    study = Study(spark, source_dir, output_dir, store=SavedStudy.STAGES).run()
    homes = add_month_and_age(study.cleaned).withColumn(
        "in_study", expr(within(settings.INLIER_RANGES))
    )
    scored = SavedStudy.load(spark, study.workspace.root).score(homes.drop(TARGET))
    columns = [SALE_ID, "parcel_id", "in_study", *SEGMENTATIONS, "prediction"]
    return study.workspace.write("scored_homes", select_columns(scored, columns))


def high_value_homes_study(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rerun the study, from outlier removal to model comparison, on high-value homes excluded from the main study."""
    reports = ["hypothesis_tests", "feature_ranks", "predictions", "model_comparison"]
    study = HighValueStudy(
        spark, source_dir, output_dir, store=["prepared", *SavedStudy.STAGES, *reports]
    )
    return study.run().model_comparison
