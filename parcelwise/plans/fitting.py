"""Jobs that fit models on the full source tables. Sales are split by parcel, and holdouts never affect a fit."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import log

from parcelwise.functions.expressions import number, stack_rows
from parcelwise.functions.numeric import age_in_year
from parcelwise.models.clustering import Clustering, ClusterSpec, fit_clusterings
from parcelwise.models.regression import ComponentRegression, Design, Regression
from parcelwise.models.tuning import search_lasso_penalty
from parcelwise.models.tweedie import fit_tweedie
from parcelwise.operators.columns import select_columns, with_expressions
from parcelwise.operators.filters import filter_at_least, drop_incomplete_rows
from parcelwise.operators.sampling import (
    SPLIT_COLUMN,
    TRAIN,
    VALIDATE,
    filter_splits,
    split_by_key,
)
from parcelwise.sources.literals import create_small_df
from parcelwise.sources.tables import PARCELS, read_table
from parcelwise.sources.workspace import Workspace, materialize
from parcelwise.study.sales import HOME_MEASURES, read_measured_sales
from parcelwise.study.settings import (
    COUNTY_NAMES,
    MIN_LIVING_AREA,
    PARCEL_ID,
    SALE_ID,
    STUDY_YEAR,
    TARGET,
)

LOCATION_YEAR_FEATURES = ("latitude", "longitude", "yearbuilt")
CLUSTER_COUNTS = range(2, 11)
LASSO_PENALTIES = (1.0, 0.01, 0.003, 0.001, 0.0003, 0.0001)


def linear_regression(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an OLS regression of log error on unscaled home features, and save the model and its predictions."""
    return _build_coefficient_report(
        spark, source_dir, output_dir, lambda design: design.unscaled().least_squares()
    )


def lasso_regression(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    penalty: float = 0.001,
) -> DataFrame:
    """Fit an L1-regularized regression on standardized features, and save the model and its predictions."""
    return _build_coefficient_report(
        spark, source_dir, output_dir, lambda design: design.lasso(penalty)
    )


def tweedie_regression(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit and save a regularized Tweedie model with its predictions. Uses power 0 as log errors can be negative."""
    return _build_coefficient_report(
        spark, source_dir, output_dir, lambda design: design.ridge(penalty)
    )


def polynomial_regression(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, degree: int = 2
) -> DataFrame:
    """Fit and save a polynomial regression of log error, and score every sale with no missing features."""
    _, scored = _fit_and_score(
        Workspace(spark, output_dir), source_dir, Design.least_squares, degree
    )
    return select_columns(scored, [SALE_ID, SPLIT_COLUMN, TARGET, "prediction"])


def pca_regression(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    components: int = 3,
) -> DataFrame:
    """Fit and save a regression of log error on the principal components of the home features."""
    workspace = Workspace(spark, output_dir)
    model, scored = _fit_and_score(
        workspace, source_dir, lambda design: design.on_principal_components(components)
    )
    return select_columns(
        scored, [SALE_ID, SPLIT_COLUMN, *model.components, "prediction"]
    )


def lasso_penalty_search(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a grid search over lasso penalties, and save the model with the lowest validation error."""
    sales = materialize(
        filter_splits(read_measured_sales(spark, source_dir), TRAIN, VALIDATE)
    )
    train = Design.measure(filter_splits(sales, TRAIN), HOME_MEASURES, TARGET)
    trials, best = search_lasso_penalty(
        train, train.remeasure(filter_splits(sales, VALIDATE), TARGET), LASSO_PENALTIES
    )
    best.model.save(spark, Workspace(spark, output_dir).path("model"))
    return create_small_df(
        spark,
        [
            (n, t.penalty, t.feature_count, t.train_rmse, t.validate_rmse, t is best)
            for n, t in enumerate(trials, 1)
        ],
        "trial int, penalty double, feature_count int, train_rmse double, validate_rmse double, is_best boolean",
    )


def rfe_ranking(spark: SparkSession, source_dir: str, keep: int = 3) -> DataFrame:
    """Rank unscaled home features and county indicators by recursive feature elimination until ``keep`` remain."""
    counties = {f"fips_code_{code}": f"fips <=> {code}" for code in COUNTY_NAMES}
    features = [*HOME_MEASURES, *counties]
    train = with_expressions(
        filter_splits(read_measured_sales(spark, source_dir, ["fips"]), TRAIN), counties
    )
    design = Design.measure(
        materialize(select_columns(train, [*features, TARGET])), features, TARGET
    )
    ranks = design.unscaled().rank_by_elimination(keep)
    rows = [
        (*feature_rank, position)
        for position, feature_rank in enumerate(ranks.items(), start=1)
    ]
    return create_small_df(spark, rows, "feature string, ranking int, position int")


def _fit_and_score(
    workspace: Workspace,
    source_dir: str,
    fit: Callable[[Design], Regression | ComponentRegression],
    degree: int = 1,
) -> tuple[Regression | ComponentRegression, DataFrame]:
    sales = materialize(read_measured_sales(workspace.spark, source_dir))
    model = fit(
        Design.measure(filter_splits(sales, TRAIN), HOME_MEASURES, TARGET, degree)
    )
    return model.save(workspace.spark, workspace.path("model")), model.transform(sales)


def _build_coefficient_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    fit: Callable[[Design], Regression],
) -> DataFrame:
    workspace = Workspace(spark, output_dir)
    model, scored = _fit_and_score(workspace, source_dir, fit)
    predictions = workspace.write(
        "predictions",
        select_columns(scored, [SALE_ID, SPLIT_COLUMN, TARGET, "prediction"]),
    )
    metrics = predictions.selectExpr(
        *(
            f"sqrt(avg(pow({TARGET} - prediction, 2)) FILTER (WHERE {SPLIT_COLUMN} = '{split}')) AS {split}_rmse"
            for split in (TRAIN, VALIDATE)
        )
    )
    coefficient_rows = [
        (repr(term), number(value))
        for term, value in model.coefficient_by_term().items()
    ]
    return metrics.selectExpr(stack_rows(coefficient_rows, "term", "coefficient"), "*")


def tweedie_home_value(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a Tweedie model, suited to a skewed target, and predict assessed values from rooms, age and size."""
    area_col = "calculatedfinishedsquarefeet"
    parcels = drop_incomplete_rows(
        read_table(spark, source_dir, PARCELS),
        ["bathroomcnt", "bedroomcnt", "yearbuilt"],
    )
    derived = {
        "home_age": age_in_year(STUDY_YEAR, "yearbuilt"),
        "log_area": log(area_col),
    }
    homes = split_by_key(
        filter_at_least(parcels, area_col, MIN_LIVING_AREA).withColumns(derived),
        PARCEL_ID,
    )
    model = fit_tweedie(
        filter_splits(homes, TRAIN),
        ["bathroomcnt", "bedroomcnt", *derived],
        "taxvaluedollarcnt",
        power=1.5,
    )
    model.save(spark, Workspace(spark, output_dir).path("model"))
    return select_columns(
        model.transform(homes, "predicted_value"),
        [PARCEL_ID, SPLIT_COLUMN, "predicted_value"],
    )


def cluster_parcels(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    clusters: int = 9,
) -> DataFrame:
    """Cluster parcels by location and year built, and save the clustering model."""
    parcels = _read_parcels_with_location_and_year(spark, source_dir)
    clustering = Clustering.fit(parcels, clusters, LOCATION_YEAR_FEATURES)
    clustering.save(spark, Workspace(spark, output_dir).path("clustering"))
    return select_columns(clustering.transform(parcels), [PARCEL_ID, "cluster_id"])


def cluster_count_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the within-cluster sum of squares for 2 to 10 parcel clusters, to help choose the cluster count."""
    specs = [ClusterSpec(k, LOCATION_YEAR_FEATURES) for k in CLUSTER_COUNTS]
    rows = []
    for k, clustering in zip(
        CLUSTER_COUNTS,
        fit_clusterings(_read_parcels_with_location_and_year(spark, source_dir), specs),
    ):
        sizes = clustering.sizes + [0] * (k - len(clustering.sizes))
        rows.append(
            (
                k,
                sum(sizes),
                clustering.total_ss,
                clustering.within_ss,
                min(sizes),
                max(sizes),
            )
        )
    return create_small_df(
        spark,
        rows,
        "k int, row_count bigint, total_ss double, within_ss double, smallest_cluster bigint, largest_cluster bigint",
    )


def _read_parcels_with_location_and_year(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    return drop_incomplete_rows(
        read_table(spark, source_dir, PARCELS, [PARCEL_ID, *LOCATION_YEAR_FEATURES]),
        LOCATION_YEAR_FEATURES,
    )
