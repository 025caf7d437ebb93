"""Mergeable quantile sketches, stored as rows of counts per logarithmic bucket (DDSketch; Masson et al., 2019).

Sketches merge exactly by summing their counts, so results are independent of row order and partitioning. A sketch
has a few hundred rows regardless of the number of input values.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, log, when

RELATIVE_ERROR = 0.005
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values at or below this threshold go in the lowest bucket, which represents 0.
_MIN_POSITIVE_VALUE = 1e-6
_ZERO_BUCKET = math.floor(math.log(_MIN_POSITIVE_VALUE, _BUCKET_GROWTH_FACTOR))


def sketch(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of a non-negative column per group, as rows of ``bucket`` and ``count``. Nulls are ignored."""
    bucket = when(
        col(value_col) > _MIN_POSITIVE_VALUE,
        ceil(log(_BUCKET_GROWTH_FACTOR, value_col)),
    ).otherwise(_ZERO_BUCKET)
    return (
        df.where(col(value_col).isNotNull())
        .groupBy(*group_cols, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained groups or multiple loads into one sketch per group."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's value ``count`` and named quantiles, accurate to within ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*group_cols)
    bucket_value = when(
        col("bucket") > _ZERO_BUCKET,
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (1 + _BUCKET_GROWTH_FACTOR),
    ).otherwise(0.0)
    cumulative_fraction = F.sum("count").over(window.orderBy("bucket")) / F.sum(
        "count"
    ).over(window)
    buckets = sketches.withColumns(
        {"middle": bucket_value, "reached": cumulative_fraction}
    )
    estimates = (
        F.min(when(col("reached") >= q, col("middle"))).alias(name)
        for name, q in quantiles.items()
    )
    return buckets.groupBy(*group_cols).agg(F.sum("count").alias("count"), *estimates)
