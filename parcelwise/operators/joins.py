"""Skew-safe joins from a fact table to dimension tables with one row per key."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from parcelwise.functions.expressions import quoted
from parcelwise.operators.columns import select_columns, with_expressions
from parcelwise.operators.filters import drop_incomplete_rows
from parcelwise.operators.layout import estimate_size_bytes, is_broadcast_by_spark
from parcelwise.session import get_shuffle_partitions
from parcelwise.sources.workspace import materialize, materialize_with_metrics

# Broadcast thresholds for lookup tables: size on disk, or row count for narrow tables.
MAX_BROADCAST_BYTES = 8 * 2**20
MAX_BROADCAST_ROWS = 200_000

# A key is hot if it fills half an average shuffle partition. It is then salted into buckets of a quarter partition.
_HOT_KEY_FRACTION = 0.5
_SALT_BUCKET_FRACTION = 0.25
_MAX_TRACKED_KEYS = 2**16
_BYTES_PER_SKETCH = 2**28
_MAX_SKETCHES = 2**12
_SALT_COLUMN = "_lane"


@dataclass(frozen=True)
class HotKeys:
    """Salting plan for skewed join keys.

    ``lanes`` is a SQL expression for the number of salt buckets a row's key needs, or None if no key is hot.
    Null counts as a key, since a left join has to shuffle those rows too.
    """

    keys: tuple[str, ...]
    lanes: str | None = None

    @classmethod
    def find(cls, facts: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys in one pass over the key columns, with a fixed-size frequent-items sketch per task."""
        spark = facts.sparkSession
        num_partitions = get_shuffle_partitions(spark)
        top_k = min(
            math.ceil(num_partitions / _HOT_KEY_FRACTION), _MAX_TRACKED_KEYS // 16
        )
        # Cast so that equal keys hash the same even if the other side of the join uses a different type.
        cast_keys = (
            f"try_cast({quoted(key)} AS {facts.schema[key].dataType.simpleString()})"
            for key in keys
        )
        key_hash = f"xxhash64({', '.join(cast_keys)})"
        num_sketches = min(
            estimate_size_bytes(facts) // _BYTES_PER_SKETCH, _MAX_SKETCHES
        )
        hashed_df = facts.selectExpr(f"{key_hash} AS key").coalesce(
            max(num_sketches, spark.sparkContext.defaultParallelism)
        )
        row_count, top_keys = hashed_df.selectExpr(
            "count(*)", f"approx_top_k(key, {top_k}, {16 * top_k})"
        ).first()

        sizes = {
            f"{key}L": count / row_count * num_partitions
            for key, count in sorted(top_keys)
        }
        salt_counts = {
            key: math.ceil(size / _SALT_BUCKET_FRACTION)
            for key, size in sizes.items()
            if size >= _HOT_KEY_FRACTION
        }
        if not salt_counts:
            return cls(tuple(keys))
        map_entries = ", ".join(f"{key}, {count}" for key, count in salt_counts.items())
        return cls(
            tuple(keys),
            f"IF({key_hash} IN ({', '.join(salt_counts)}), map({map_entries})[{key_hash}], 1)",
        )

    @classmethod
    def for_joins(
        cls, facts: DataFrame, keys: Sequence[str], *dimensions: DataFrame
    ) -> HotKeys:
        """Like ``find``, but skip detection if Spark will broadcast all ``dimensions`` and no shuffle is needed."""
        return (
            cls(tuple(keys))
            if all(map(is_broadcast_by_spark, dimensions))
            else cls.find(facts, keys)
        )

    def spread(self, facts: DataFrame, row_id: str) -> DataFrame:
        """Add a salt column to ``facts``. If it is reused across several joins, only the first shuffles the facts.

        The salt is a hash of ``row_id``, so a retried task sends each row to the same partition.
        """
        if self.lanes is None:
            return facts
        return with_expressions(
            facts, {_SALT_COLUMN: f"pmod(hash({quoted(row_id)}), {self.lanes})"}
        )

    def join(
        self, facts: DataFrame, dimension: DataFrame, row_id: str, how: str = "inner"
    ) -> DataFrame:
        """Perform an inner, left or left-semi equi-join, salting the hot keys.

        Only the hot keys' dimension rows are replicated across salt buckets.
        """
        if self.lanes is None:
            return facts.join(dimension, list(self.keys), how)
        if _SALT_COLUMN not in facts.columns:
            return self.join(self.spread(facts, row_id), dimension, row_id, how).drop(
                _SALT_COLUMN
            )
        replicated_df = with_expressions(
            dimension, {_SALT_COLUMN: f"explode(sequence(0, {self.lanes} - 1))"}
        )
        return facts.join(replicated_df, [*self.keys, _SALT_COLUMN], how)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``facts``, identified by ``row_id``, to ``dimension``, salting hot keys if the join shuffles."""
    return HotKeys.for_joins(facts, keys, dimension).join(facts, dimension, row_id, how)


def join_aggregate(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Like ``join_dimension``, for a narrow aggregate.

    Spark cannot estimate the aggregate's size, so it is materialized and counted first.
    """
    materialized_df, metrics = materialize_with_metrics(
        dimension, expr("count(*) AS rows")
    )
    if metrics["rows"] <= MAX_BROADCAST_ROWS:
        return facts.join(broadcast(materialized_df), list(keys), how)
    return HotKeys.find(facts, keys).join(facts, materialized_df, row_id, how)


def get_broadcast_keys(batch_df: DataFrame, key: str) -> DataFrame | None:
    """Return the batch's distinct keys with a broadcast hint, or None if there are too many. Triggers a count."""
    keys_df = batch_df.select(quoted(key)).distinct()
    return broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_ROWS else None


def join_incremental(
    batch_df: DataFrame, dimension: DataFrame, key: str, row_id: str, how: str = "inner"
) -> DataFrame:
    """Like ``join_dimension``, for an incremental batch and a narrow dimension. Cost scales with the batch size.

    If the batch has few keys, a broadcast semi-join filters the dimension and neither side is shuffled. Otherwise
    hot keys are detected on the batch itself.
    """
    keys_df = (
        None if is_broadcast_by_spark(dimension) else get_broadcast_keys(batch_df, key)
    )
    if keys_df is None:
        return join_dimension(batch_df, dimension, [key], row_id, how)
    return batch_df.join(broadcast(dimension.join(keys_df, key, "left_semi")), key, how)


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, row_id: str, how: str = "left"
) -> DataFrame:
    """Join a lookup table, broadcasting it if its size on disk is within the threshold and salting otherwise."""
    if estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup), key, how)
    return join_dimension(df, lookup, [key], row_id, how)


def add_lookups(
    df: DataFrame, lookups: Mapping[str, DataFrame], row_id: str
) -> DataFrame:
    """Append the columns of each table in ``lookups``, keyed by join column. Unmatched rows are kept, with nulls."""
    enriched_df = df
    for key, lookup in lookups.items():
        enriched_df = join_lookup(enriched_df, lookup, key, row_id)
    return select_columns(
        enriched_df, dict.fromkeys([*df.columns, *enriched_df.columns])
    )


def max_per_key(
    df: DataFrame, key: str, value: str, count_as: str | None = None
) -> DataFrame:
    """Return the maximum ``value`` per key and, if ``count_as`` is given, the row count.

    Rows with a missing key or value are ignored.
    """
    counts = [F.count("*").alias(count_as)] if count_as else []
    return (
        drop_incomplete_rows(df, [key, value])
        .groupBy(quoted(key))
        .agg(F.max(quoted(value)).alias(value), *counts)
    )


def get_latest_rows(
    df: DataFrame,
    key: str,
    time_col: str,
    row_id: str,
    count_as: str | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the latest rows per key by ``time_col``, keeping ties. Rows with a missing key or time are ignored.

    Rows are shuffled once, for a window partitioned by key and salt. Only hot keys are pre-aggregated, because
    they span several window partitions; the sketch that detected them bounds their number.
    """
    hot_keys = hot_keys or HotKeys.for_joins(df, [key], df)
    salted_df = hot_keys.spread(drop_incomplete_rows(df, [key, time_col]), row_id)
    window = f"OVER (PARTITION BY {quoted(key)}{f', {_SALT_COLUMN}' if hot_keys.lanes else ''})"
    latest_sql = f"max({quoted(time_col)}) {window}"
    count_sql = f"count(*) {window}"
    if hot_keys.lanes:
        hot_max_df = max_per_key(
            df.where(f"{hot_keys.lanes} > 1"), key, time_col, "_count"
        )
        salted_df = salted_df.join(
            broadcast(materialize(hot_max_df.withColumnRenamed(time_col, "_latest"))),
            key,
            "left",
        )
        latest_sql = f"coalesce(_latest, {latest_sql})"
        count_sql = f"coalesce(_count, {count_sql})"
    count_exprs = {count_as: count_sql} if count_as else {}
    flagged_df = with_expressions(
        salted_df, {"_is_latest": f"{quoted(time_col)} = {latest_sql}", **count_exprs}
    )
    return select_columns(flagged_df.where("_is_latest"), [*df.columns, *count_exprs])


def build_key_match_report(
    links: Mapping[str, tuple[DataFrame, DataFrame, str]],
) -> DataFrame:
    """Count null, unmatched and unused keys per foreign-key link, given as ``target name: (source, target, key)``.

    Both sides of all links are counted per key in one pre-aggregated shuffle, without any joins.
    """
    spark = next(iter(links.values()))[0].sparkSession
    # A zero-count placeholder row keeps a link in the report when both of its tables are empty.
    placeholder_df = spark.range(len(links), numPartitions=1).selectExpr(
        "CAST(id AS int)", "NULL", "0", "0"
    )
    keys_df = placeholder_df.toDF("link", "key", "uses", "targets")
    for link_index, (source_df, target_df, key) in enumerate(links.values()):
        keys_df = keys_df.union(
            source_df.selectExpr(str(link_index), quoted(key), "1", "0")
        )
        keys_df = keys_df.union(
            target_df.selectExpr(str(link_index), quoted(key), "0", "1")
        )
    counts_df = keys_df.groupBy("link", "key").agg(
        expr("sum(uses) AS uses"), expr("sum(targets) AS targets")
    )
    metrics = {
        "row_count": "sum(uses)",
        "null_rows": "sum(IF(key IS NULL, uses, 0))",
        "matched_rows": "sum(IF(key IS NOT NULL AND targets > 0, uses, 0))",
        "unmatched_rows": "sum(IF(key IS NOT NULL AND targets = 0, uses, 0))",
        "unmatched_keys": "count_if(key IS NOT NULL AND targets = 0)",
        "unused_keys": "sum(IF(key IS NULL OR uses = 0, targets, 0))",
    }
    by_link = counts_df.groupBy(lit(list(links))[col("link")].alias("target_table"))
    return by_link.agg(*(expr(f"{sql} AS {name}") for name, sql in metrics.items()))
