"""DataFrame size estimation and partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

# A table up to _ROW_GROUP_BYTES is often one Parquet row group. Less than _MIN_TASK_BYTES does not justify a task.
_ROW_GROUP_BYTES = 128 * 2**20
_MIN_TASK_BYTES = 256 * 2**10


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, which for a scan is based on file sizes. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcast_by_spark(df: DataFrame) -> bool:
    """Return whether ``df`` is within Spark's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def collect_at_most(df: DataFrame, limit: int, error_message: str) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError(error_message)`` if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(error_message)
    return rows


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a table that a single task would read, to parallelize expensive work. Larger tables are unchanged."""
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > 1 and size_bytes <= _ROW_GROUP_BYTES
        else df
    )
