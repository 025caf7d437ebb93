"""Model evaluation. Each operator takes a wide DataFrame: the actual value and one prediction column per model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct

from parcelwise.functions.expressions import (
    array_of,
    measured,
    number,
    quoted,
    stack_rows,
)
from parcelwise.functions.numeric import round_half_even
from parcelwise.operators.sampling import SPLIT_COLUMN, SPLITS, TEST, TRAIN, VALIDATE
from parcelwise.sources.literals import create_small_df

# Row labels for ``final_readout``.
BASELINE_LABEL = "Baseline"
SPLIT_LABELS = {TRAIN: "Train", VALIDATE: "Validate", TEST: "Final (test)"}


def _variance_sql(expr: str) -> str:
    """Return SQL for a population variance that is exactly 0 for constant input and null for empty input."""
    return f"IF(min({expr}) = max({expr}), 0D, var_pop({expr}))"


def compute_residuals(
    df: DataFrame, actual: str, models: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and model: ``id_cols``, ``model``, ``actual``, ``prediction``, ``residual``."""
    ids = [quoted(name) for name in id_cols]
    wide_df = df.selectExpr(
        *ids,
        f"{measured(actual)} AS _actual",
        *(f"{measured(m)} AS {quoted(m)}" for m in models),
    )
    long_df = wide_df.unpivot(
        [*ids, "_actual"], [quoted(model) for model in models], "model", "prediction"
    )
    return long_df.selectExpr(
        *ids,
        "model",
        "_actual AS actual",
        "prediction",
        "_actual - prediction AS residual",
    )


def compute_sums_of_squares(
    df: DataFrame, actual: str, models: Sequence[str], decimals: int | None = 2
) -> DataFrame:
    """Compute the error, explained and total sums of squares, MSE and RMSE for each model.

    Residuals are rounded to ``decimals`` places before squaring, unless that is None. ``tss`` is ``ess + sse``,
    which equals the total sum of squares of the actuals only for a least-squares fit on the same rows.
    """

    def build_metrics_struct(model: str) -> Column:
        residual = f"({measured(actual)} - {measured(model)})"
        error = (
            F.expr(residual)
            if decimals is None
            else round_half_even(F.expr(residual), decimals)
        )
        predicted = f"IF({residual} IS NULL, NULL, {measured(model)})"
        return struct(
            lit(model).alias("model"),
            F.expr(f"count({residual}) AS row_count"),
            F.sum(error * error).alias("sse"),
            F.expr(
                f"count({residual}) * ({_variance_sql(predicted)} + pow(avg({residual}), 2)) AS ess"
            ),
        )

    sums_df = df.agg(array(*map(build_metrics_struct, models)).alias("lines")).select(
        inline("lines")
    )
    return sums_df.selectExpr(
        "*",
        "ess + sse AS tss",
        "try_divide(sse, row_count) AS mse",
        "sqrt(try_divide(sse, row_count)) AS rmse",
    )


def compare_models(
    df: DataFrame, actual: str, models: Sequence[str], splits: Sequence[str] = ()
) -> DataFrame:
    """Compute RMSE and R squared per model and split, over rows that have both the actual and that prediction.

    The result covers every split in the data, plus those in ``splits`` even if they have no rows.
    """
    scored_df = df.where(f"{SPLIT_COLUMN} IS NOT NULL")
    if splits:
        placeholder_df = create_small_df(
            df.sparkSession, [[split] for split in splits], f"{SPLIT_COLUMN} string"
        )
        scored_df = scored_df.unionByName(placeholder_df, allowMissingColumns=True)
    mse_sql = "avg(residual * residual)"
    return (
        compute_residuals(scored_df, actual, models, [SPLIT_COLUMN])
        .groupBy("model", SPLIT_COLUMN)
        .agg(
            F.expr("count(residual) AS row_count"),
            F.expr(f"sqrt({mse_sql}) AS rmse"),
            F.expr(
                f"1 - try_divide({mse_sql}, {_variance_sql('IF(residual IS NULL, NULL, actual)')}) AS r2"
            ),
        )
    )


def evaluate_mean_baseline(df: DataFrame, target: str, decimals: int = 4) -> DataFrame:
    """Compute each split's RMSE when always predicting its own mean, rounded to ``decimals`` places."""
    values_df = df.selectExpr(SPLIT_COLUMN, f"{measured(target)} AS value").where(
        "value IS NOT NULL"
    )
    baseline = f"bround(avg(value), {int(decimals)})"
    return values_df.groupBy(SPLIT_COLUMN).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"{baseline} AS baseline"),
        F.expr(
            f"sqrt({_variance_sql('value')} + pow(avg(value) - {baseline}, 2)) AS rmse"
        ),
    )


def final_readout(df: DataFrame, actual: str, model: str) -> DataFrame:
    """Return four rows: the mean baseline's RMSE on train, then the model's RMSE per split compared with it."""
    residuals_df = compute_residuals(df, actual, [model], [SPLIT_COLUMN]).where(
        "residual IS NOT NULL"
    )
    train_actual = f"IF({SPLIT_COLUMN} = '{TRAIN}', actual, NULL)"
    metrics_df = residuals_df.selectExpr(
        f"sqrt({_variance_sql(train_actual)}) AS baseline_rmse",
        *(f"count_if({SPLIT_COLUMN} = '{split}') AS {split}_rows" for split in SPLITS),
        *(
            f"sqrt(avg(IF({SPLIT_COLUMN} = '{split}', residual * residual, NULL))) AS {split}_rmse"
            for split in SPLITS
        ),
    )
    report_rows = [(repr(BASELINE_LABEL), f"{TRAIN}_rows", "baseline_rmse")]
    report_rows += [
        (repr(label), f"{split}_rows", f"{split}_rmse")
        for split, label in SPLIT_LABELS.items()
    ]
    report_df = metrics_df.selectExpr(
        stack_rows(report_rows, "label", "row_count", "rmse"), "baseline_rmse"
    )
    return report_df.selectExpr(
        "*", "try_divide(rmse - baseline_rmse, baseline_rmse) AS relative_diff"
    )


def equal_width_histogram(
    df: DataFrame, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Count each column's values in equal-width bins over its own range, including empty bins.

    Bins are left-inclusive, and the last bin also includes the maximum. A constant column has a single bin
    and a column without values has none.
    """
    bounds = df.selectExpr(
        *(f"struct(min({value}), max({value}))" for value in map(measured, columns))
    ).first()
    edges = [_equal_width_edges(low, high, bins) for low, high in bounds]

    def bin_number_sql(name: str, column_edges: list[float]) -> str:
        edge_checks = (
            f"CAST({measured(name)} >= {number(edge)} AS int)"
            for edge in column_edges[:-1]
        )
        return " + ".join(edge_checks) or "CAST(NULL AS int)"

    binned_df = df.selectExpr(
        f"posexplode({array_of(map(bin_number_sql, columns, edges))}) AS (item, bin_number)"
    )
    all_bins_df = create_small_df(
        df.sparkSession,
        [
            (
                column_index,
                columns[column_index],
                n,
                column_edges[n - 1],
                column_edges[n],
            )
            for column_index, column_edges in enumerate(edges)
            for n in range(1, len(column_edges))
        ],
        "item int, series string, bin_number int, lower_edge double, upper_edge double",
    )
    counts_df = all_bins_df.join(
        binned_df.groupBy("item", "bin_number").count(), ["item", "bin_number"], "left"
    )
    return counts_df.selectExpr(
        "series",
        "bin_number",
        "lower_edge",
        "upper_edge",
        "coalesce(count, 0) AS value_count",
    )


def _equal_width_edges(low: float | None, high: float | None, bins: int) -> list[float]:
    if low is None:
        return []
    width = (high - low) / bins
    return [low + i * width for i in range(bins + 1)] if low < high else [low, high]
