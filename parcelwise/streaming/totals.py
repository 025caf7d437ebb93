"""Incremental aggregation that merges each streaming batch's sums into stored running totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.operators.columns import select_columns, with_expressions
from parcelwise.sources.versions import VersionedTable


def add_to_totals(
    totals: VersionedTable,
    batch_id: int,
    df: DataFrame,
    keys: Sequence[str],
    derived_metrics: Mapping[str, str],
) -> None:
    """Sum the non-key columns of ``df`` into ``totals`` by ``keys`` and recompute the SQL ``derived_metrics``.

    Each version is numbered with its batch id and builds on the previous version, so a batch that is retried
    after a failure is not counted twice.
    """
    previous_version = totals.latest(before=batch_id)
    if previous_version:
        df = df.union(select_columns(totals.read(previous_version.name), df.columns))
    sums = df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )
    totals.write(with_expressions(sums, derived_metrics), number=batch_id)
    totals.discard_superseded()
