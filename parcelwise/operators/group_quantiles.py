"""Exact quantiles per group, for any number of groups of any size.

Uses the same iterative histogram refinement as the ``quantiles`` module, but keeps the histograms in Spark, since
their number grows with the groups. Window functions run only over a group's buckets, never over its rows, so even
a skewed group with a third of the table is distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from parcelwise.functions.expressions import all_of, measured, number, quoted
from parcelwise.operators.joins import MAX_BROADCAST_ROWS
from parcelwise.operators.quantiles import (
    CELL_BITS,
    CELL_FAN_OUT,
    round_to_bits_sql,
    check_probabilities,
)
from parcelwise.sources.workspace import materialize, materialize_with_metrics

# A bucket needs refining if it may contain values other than its min and max.
_IS_UNRESOLVED = "(low < high AND size > 2)"
_WHOLE_PARTITION = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group that has values: its keys, ``value_count`` and a column per named probability.

    ``weight`` is an optional column of frequency weights. Null keys form their own group.
    ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    check_probabilities(probabilities.values())
    group = [f"key{index}" for index in range(len(keys))]
    values = df.selectExpr(
        *(f"{quoted(key)} AS {alias}" for key, alias in zip(keys, group)),
        f"{measured(value)} AS value",
        f"CAST({quoted(weight) if weight else 1} AS bigint) AS weight",
    ).where("value IS NOT NULL AND weight > 0")

    quantiles = (
        expr(f"{_interpolate_quantile(p)} AS {quoted(name)}")
        for name, p in probabilities.items()
    )
    buckets = _resolve_rank_buckets(values, group, list(probabilities.values()))
    return (
        buckets.groupBy(*group, "total")
        .agg(*quantiles)
        .toDF(*keys, "value_count", *probabilities)
    )


def _resolve_rank_buckets(
    values: DataFrame, group: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """For each target rank in each group, find a bucket whose min or max is the value at that rank."""
    values = values.selectExpr("*", "0L AS skipped", "CAST(NULL AS bigint) AS total")
    resolved = []
    for bits in CELL_BITS[:-1]:
        buckets, unresolved_stats = materialize_with_metrics(
            _find_rank_buckets(values, group, probabilities, bits),
            expr(f"count(IF({_IS_UNRESOLVED}, 1, NULL)) AS count"),
            expr(f"max(IF({_IS_UNRESOLVED}, size, 0)) AS largest"),
        )
        resolved.append(buckets.where(f"NOT {_IS_UNRESOLVED}"))
        if not unresolved_stats["count"]:
            return reduce(DataFrame.union, resolved)
        values = _filter_to_buckets(
            values,
            buckets.where(_IS_UNRESOLVED),
            unresolved_stats["count"],
            group,
            bits,
        )
        if unresolved_stats["largest"] <= CELL_FAN_OUT:
            break
        values = materialize(values)
    return reduce(
        DataFrame.union,
        [*resolved, _find_rank_buckets(values, group, probabilities, CELL_BITS[-1])],
    )


def _find_rank_buckets(
    values: DataFrame, group: Sequence[str], probabilities: Iterable[float], bits: int
) -> DataFrame:
    """Count values per bucket and keep the buckets that contain a target rank.

    ``skipped`` is the number of values in the group below the parent bucket, and ``below`` is the number
    below the current, finer bucket.
    """
    partition_by = f"PARTITION BY {', '.join([*group, 'skipped'])}"
    buckets = values.groupBy(
        *group, "skipped", "total", expr(f"{round_to_bits_sql('value', bits)} AS cell")
    ).agg(
        expr("min(value) AS low"),
        expr("max(value) AS high"),
        expr("sum(weight) AS size"),
    )
    ranked = buckets.selectExpr(
        *group,
        "cell",
        "low",
        "high",
        "size",
        f"skipped + sum(size) OVER ({partition_by} ORDER BY cell ROWS UNBOUNDED PRECEDING) - size AS below",
        f"coalesce(total, sum(size) OVER ({partition_by} ORDER BY cell {_WHOLE_PARTITION})) AS total",
    )
    return ranked.where(
        " OR ".join(
            _contains_rank(rank)
            for p in probabilities
            for rank in _neighbouring_ranks(p)
        )
    )


def _filter_to_buckets(
    values: DataFrame,
    buckets: DataFrame,
    bucket_count: int,
    group: Sequence[str],
    bits: int,
) -> DataFrame:
    """Keep the values that fall in ``buckets``, each with its bucket's rank offset within the group."""
    if bucket_count <= MAX_BROADCAST_ROWS:
        buckets = broadcast(buckets)
    else:
        # Joining on the bucket avoids skew from large groups; pre-aggregating avoids skew from repeated values.
        values = values.groupBy(*group, "value").agg(expr("sum(weight) AS weight"))
    in_bucket = [
        f"{round_to_bits_sql('v.value', bits)} = c.cell",
        "v.value >= c.low",
        "v.value <= c.high",
    ]
    joined = values.alias("v").join(
        buckets.alias("c"),
        expr(all_of([f"v.{k} <=> c.{k}" for k in group] + in_bucket)),
    )
    return joined.selectExpr(
        *(f"v.{key}" for key in group),
        "v.value",
        "v.weight",
        "c.below AS skipped",
        "c.total",
    )


def _quantile_position(p: float) -> str:
    return f"({number(p)} * (total - 1))"


def _neighbouring_ranks(p: float) -> tuple[str, str]:
    return f"floor({_quantile_position(p)})", f"ceil({_quantile_position(p)})"


def _contains_rank(rank: str) -> str:
    return f"({rank} >= below AND {rank} < below + size)"


def _interpolate_quantile(p: float) -> str:
    lower, upper = (
        f"max(IF({_contains_rank(rank)}, IF({rank} = below, low, high), NULL))"
        for rank in _neighbouring_ranks(p)
    )
    return f"{lower} + ({upper} - {lower}) * ({_quantile_position(p)} % 1)"
