"""A mergeable sketch for computing approximate quantiles in a single pass.

A sketch stores values at evenly spaced ranks, each weighted by the number of values since the previous one. Compaction
adds a normalized rank error of at most ``1 / _SKETCH_SIZE`` and happens four times: per chunk of rows, per
task, and at both merge levels. The error bound is therefore deterministic, regardless of the values or their order.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from parcelwise.functions.expressions import quoted

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum rank error of an estimate, as a fraction of the value count.
RANK_ERROR = 0.001

_SKETCH_SIZE = round(4 / RANK_ERROR)
_CHUNK_ROWS = 2**18
# Number of task sketches per group at the first merge level. At this fan-in, two levels cover a million tasks.
_FAN_IN = 1024
_SCHEMA = "slot long, values array<double>, weights array<long>"


class RankSketch(NamedTuple):
    """Ascending ``values``, each weighted by the number of input values it represents."""

    values: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> RankSketch:
        """Build a sketch from ``values``, ignoring NaN."""
        sorted_values = np.sort(values[~np.isnan(values)])
        return cls(sorted_values, np.ones(len(sorted_values), np.int64))._thinned()

    @classmethod
    def merged(cls, sketches: Sequence[RankSketch]) -> RankSketch:
        """Merge ``sketches`` into a single sketch."""
        values, weights = map(np.concatenate, zip(*sketches))
        order = np.argsort(values, kind="stable")
        return cls(values[order], weights[order])._thinned()

    @property
    def total(self) -> int:
        """The exact number of values."""
        return int(self.weights.sum())

    def value_at(self, rank: int) -> float:
        """Estimate the value at zero-based ``rank``, with a normalized rank error of at most ``RANK_ERROR``."""
        return float(
            self.values[np.searchsorted(np.cumsum(self.weights), rank, side="right")]
        )

    def _thinned(self) -> RankSketch:
        if len(self.values) <= _SKETCH_SIZE:
            return self
        cumulative_weights = np.unique(
            1 + np.arange(_SKETCH_SIZE + 1) * (self.total - 1) // _SKETCH_SIZE
        )
        return RankSketch(
            self.values[np.searchsorted(np.cumsum(self.weights), cumulative_weights)],
            np.diff(cumulative_weights, prepend=0),
        )


def build_rank_sketches(df: DataFrame, columns: Sequence[str]) -> dict[str, RankSketch]:
    """Build sketches for all ``columns`` in one pass, ignoring nulls and NaN. Only the sketches are shuffled."""
    sketches = dict.fromkeys(columns, RankSketch.of(np.empty(0)))
    if columns:
        values_df = df.selectExpr(
            *(
                f"CAST({quoted(name)} AS double) AS c{column_idx}"
                for column_idx, name in enumerate(columns)
            )
        )
        partition_sketches_df = values_df.mapInArrow(_sketch_partition, _SCHEMA)
        merge_groups = partition_sketches_df.withColumn(
            "lane", expr(f"spark_partition_id() DIV {_FAN_IN}")
        ).groupBy("slot", "lane")
        merged_df = (
            merge_groups.applyInArrow(_merge_sketch_group, _SCHEMA)
            .groupBy("slot")
            .applyInArrow(_merge_sketch_group, _SCHEMA)
        )
        sketches |= {
            columns[column_idx]: RankSketch(*map(np.array, arrays))
            for column_idx, *arrays in merged_df.collect()
        }
    return sketches


def _sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk_sketches = [
        [RankSketch.of(column.to_numpy()) for column in chunk.columns]
        for chunk in _iter_chunks(batches)
    ]
    for column_idx, sketches in enumerate(zip(*chunk_sketches)):
        yield _sketch_to_record_batch(column_idx, RankSketch.merged(sketches))


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, rows = [], 0
    for batch in batches:
        buffer.append(batch)
        rows += len(batch)
        if rows >= _CHUNK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _merge_sketch_group(rows: pa.Table) -> pa.Table:
    sketch_arrays = zip(rows["values"].to_numpy(), rows["weights"].to_numpy())
    return pa.table(
        _sketch_to_record_batch(
            rows["slot"][0].as_py(),
            RankSketch.merged([RankSketch(*arrays) for arrays in sketch_arrays]),
        )
    )


def _sketch_to_record_batch(column_idx: int, sketch: RankSketch) -> pa.RecordBatch:
    list_arrays = (pa.ListArray.from_arrays([0, len(array)], array) for array in sketch)
    return pa.record_batch(
        [pa.array([column_idx]), *list_arrays], ["slot", *RankSketch._fields]
    )
