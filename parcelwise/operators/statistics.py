"""Descriptive statistics and significance tests."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_last, expr, lit

from parcelwise.functions.expressions import (
    all_of,
    array_of,
    measured,
    is_present,
    quoted,
)
from parcelwise.functions.numeric import f_upper_tail
from parcelwise.operators.columns import select_columns, nan_to_null
from parcelwise.operators.ordering import add_report_row_numbers, add_row_numbers
from parcelwise.operators.sampling import count_occurrences
from parcelwise.sources.literals import create_small_df

# Smaller p-values are reported as 0.
MIN_P_VALUE = 1e-12

# A squared correlation this close to 1 is treated as a perfect fit, allowing for floating-point error.
_PERFECT_FIT_TOLERANCE = 1e-13


def shape(
    df: DataFrame, by: Sequence[str] = (), uncounted: Collection[str] = ()
) -> DataFrame:
    """Return row and column counts, overall or per group, excluding the ``by`` and ``uncounted`` columns."""
    column_count = len(
        [name for name in df.columns if name not in by and name not in uncounted]
    )
    return df.groupBy(*map(quoted, by)).agg(
        count("*").alias("row_count"), lit(column_count).alias("column_count")
    )


def sorted_value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct values and their counts, numbered in ascending order with nulls last."""
    counts = count_occurrences(
        nan_to_null(select_columns(df, [column])).toDF("value"), "row_count"
    )
    return add_row_numbers(counts, asc_nulls_last("value")).select(
        "position", "value", "row_count"
    )


def one_way_anova(
    df: DataFrame, measures: Sequence[str], factors: Sequence[str]
) -> DataFrame:
    """Test whether each measure's mean differs between the levels of each factor.

    Returns one row per measure and factor, ignoring rows where either is missing. ``f_statistic`` and
    ``p_value`` are null if there are fewer than two levels or the within-group variance is zero.
    """
    pairs = [(measure, factor) for measure in measures for factor in factors]
    levels = array_of(
        f"IF({is_present(df.schema[name])}, CAST({quoted(name)} AS string), NULL)"
        for name in factors
    )
    observations = (
        df.selectExpr(
            f"{array_of(map(measured, measures))} AS measures",
            f"posexplode({levels}) AS (factor, level)",
        )
        .selectExpr("factor", "level", "posexplode(measures) AS (measure, value)")
        .where("level IS NOT NULL AND value IS NOT NULL")
    )
    group_stats = observations.groupBy(
        expr(f"measure * {len(factors)} + factor AS item"), "level"
    ).agg(
        expr("count(*) AS size"),
        expr("avg(value) AS mean"),
        expr("IF(min(value) < max(value), var_pop(value) * count(*), 0D) AS within"),
    )
    # The between-group variance needs the grand mean, and there may be too many groups for one window partition.
    # Pooling groups of equal size first leaves fewer than sqrt(2n) rows and loses no precision.
    pooled_stats = group_stats.groupBy("item", "size").agg(
        expr("count(*) AS group_count"),
        expr("sum(size) AS row_count"),
        expr("avg(mean) AS mean"),
        expr("var_pop(mean) AS spread"),
        expr("sum(within) AS within"),
    )
    grand_mean = "sum(row_count * mean) OVER (PARTITION BY item) / sum(row_count) OVER (PARTITION BY item)"
    sums_of_squares = (
        pooled_stats.selectExpr("*", f"mean - {grand_mean} AS offset")
        .groupBy("item")
        .agg(
            expr("sum(row_count) AS n"),
            expr("sum(group_count) AS g"),
            expr("sum(row_count * (spread + offset * offset)) AS between_groups"),
            expr("sum(within) AS within_groups"),
        )
    )
    report = _label_statistics(
        sums_of_squares, pairs, "measure string, factor string"
    ).selectExpr(
        "measure",
        "factor",
        "coalesce(n, 0) AS row_count",
        "coalesce(g, 0) AS group_count",
        "IF(g > 1 AND within_groups > 0, between_groups / (g - 1) / (within_groups / (n - g)), NULL) AS f_statistic",
    )
    p_value = f_upper_tail(
        col("f_statistic"), expr("group_count - 1"), expr("row_count - group_count")
    )
    return report.withColumn("p_value", p_value).withColumn(
        "p_value", expr(f"IF(p_value < {MIN_P_VALUE}, 0D, p_value)")
    )


def compute_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute each pair's Pearson correlation over pairwise-complete rows, or null if either column is constant.

    Dozens of ``corr`` aggregates are too wide for Spark's code generation. Instead, each task aggregates its
    Arrow batches and Spark merges the partial results, which is about three times faster.
    """
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    column_indices = [[columns.index(name) for name in pair] for pair in pairs]

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Shift each pair by its first observation to avoid losing precision on large offsets.
        origins = {}
        sums = np.zeros((len(column_indices), 6))
        for batch in batches:
            values = batch.to_numpy().T
            observed = ~np.isnan(values)
            for pair_id, (a, b) in enumerate(column_indices):
                valid_mask = observed[a] & observed[b]
                if valid_mask.any():
                    x0, y0 = origins.setdefault(
                        pair_id, values[[a, b], valid_mask.argmax()]
                    )
                    x = values[a][valid_mask] - x0
                    y = values[b][valid_mask] - y0
                    sums[pair_id] += len(x), x.sum(), y.sum(), x @ x, y @ y, x @ y
        rows = []
        for pair_id, (x0, y0) in origins.items():
            n, x, y, xx, yy, xy = sums[pair_id]
            rows.append(
                (
                    pair_id,
                    int(n),
                    x0 + x / n,
                    y0 + y / n,
                    xx - x * x / n,
                    yy - y * y / n,
                    xy - x * y / n,
                )
            )
        if rows:
            yield pd.DataFrame(rows)

    values = df.selectExpr(
        *(f"{measured(name)} AS c{index}" for index, name in enumerate(columns))
    )
    partial_stats = values.mapInPandas(
        aggregate_partition,
        "item int, n bigint, x double, y double, xx double, yy double, xy double",
    )
    offsets = (
        f"{v} - sum(n * {v}) OVER (PARTITION BY item) / sum(n) OVER (PARTITION BY item) AS d{v}"
        for v in "xy"
    )
    denominator = " * ".join(f"sqrt(sum({v}{v} + n * d{v} * d{v}))" for v in "xy")
    both_vary = all_of(f"max({v}{v}) > 0 OR min({v}) < max({v})" for v in "xy")
    correlations = (
        partial_stats.selectExpr("*", *offsets)
        .groupBy("item")
        .agg(
            expr("sum(n) AS rows"),
            expr(
                f"IF({both_vary}, sum(xy + n * dx * dy) / ({denominator}), NULL) AS r"
            ),
        )
    )
    return _label_statistics(
        correlations, pairs, "column_a string, column_b string"
    ).selectExpr(
        "column_a",
        "column_b",
        "coalesce(rows, 0) AS row_count",
        "IF(abs(r) > 1, signum(r), r) AS correlation",
    )


def best_by_f_score(
    df: DataFrame, features: Sequence[str], target: str, k: int
) -> DataFrame:
    """Rank features by univariate regression F-score against the target, and flag the top ``k`` as selected."""
    r_squared = "correlation * correlation"
    is_defined = f"row_count > 2 AND 1 - {r_squared} > {_PERFECT_FIT_TOLERANCE}"
    scores = compute_correlations(
        df, [(feature, target) for feature in features]
    ).selectExpr(
        "column_a AS feature",
        "row_count",
        f"IF({is_defined}, {r_squared} * (row_count - 2) / (1 - {r_squared}), NULL) AS f_score",
    )
    is_selected = expr(f"position <= {int(k)} AND f_score IS NOT NULL")
    return add_report_row_numbers(
        scores, desc_nulls_last("f_score"), "feature"
    ).withColumn("selected", is_selected)


def _label_statistics(
    stats: DataFrame, items: Sequence[tuple], schema: str
) -> DataFrame:
    """Join labels to statistics keyed by index in ``items``. Items without a match get null statistics."""
    labels = create_small_df(
        stats.sparkSession,
        [(i, *item) for i, item in enumerate(items)],
        f"item int, {schema}",
    )
    return labels.join(stats, "item", "left")
