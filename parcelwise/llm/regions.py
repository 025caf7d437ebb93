"""Content-defined chunking of texts into overlapping regions, so identical passages are split and sampled the same way.

Every window of ``width`` bytes has an anchor, its position with the smallest hash (winnowing; Schleimer et al.,
2003). Adjacent windows usually share an anchor, and a region is the union of the windows that do. Each window thus
belongs to exactly one region, and identical windows have the same offset from their anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from parcelwise.llm import arrays
from parcelwise.llm.arrays import RaggedArray

_WINDOWS_PER_CHUNK = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)
_FIELDS = ("start", "length", "anchor", "copies", "seed", "digest")


def extract_regions(texts: DataFrame, width: int) -> DataFrame:
    """Split ``select_keyed_texts`` output into regions, each with a ``start``, ``length`` and ``anchor`` in bytes.

    ``anchor`` is relative to the region start. ``digest`` hashes the whole region, and ``seed`` hashes the bytes at
    the anchor, which all of the region's windows contain. In periodic text, consecutive identical regions are
    collapsed into one row, with their count in ``copies``.
    """

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            row_indices, columns = _compute_region_arrays(
                arrays.ragged_from_strings(batch["text"]), width
            )
            yield pa.record_batch(
                [batch["key"].take(row_indices), *columns], ["key", *_FIELDS]
            )

    schema = ", ".join(
        [texts.select("key").schema.toDDL(), *(f"{name} long" for name in _FIELDS)]
    )
    return texts.select("key", "text").mapInArrow(extract_from_batches, schema)


def _compute_region_arrays(
    texts: RaggedArray, width: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    seed_bytes = width // 4
    change_points, anchors = _find_minimizer_changes(
        texts.values, width - seed_bytes + 1
    )
    starts = np.union1d(change_points, texts.offsets[:-1])
    row_indices = np.searchsorted(texts.offsets[:-1], starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(texts.values)) - 1 + width,
        texts.offsets[row_indices + 1],
    )
    has_full_window = ends - starts >= width
    row_indices = row_indices[has_full_window]
    starts = starts[has_full_window]
    ends = ends[has_full_window]

    digests = _hash_byte_ranges(texts.values, starts, ends)
    group_starts = np.flatnonzero(arrays.group_start_mask(row_indices, digests))
    copies = np.diff(group_starts, append=len(row_indices))
    row_indices = row_indices[group_starts]
    starts = starts[group_starts]
    ends = ends[group_starts]
    anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]
    seeds = _hash_byte_ranges(texts.values, anchors, anchors + seed_bytes)
    return row_indices, [
        starts - texts.offsets[row_indices],
        ends - starts,
        anchors - starts,
        copies,
        seeds,
        digests[group_starts],
    ]


def _find_minimizer_changes(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window start offsets at which the minimizer changes, and each new minimizer's position.

    A window's minimizer is the leftmost minimum hash among its ``window_size`` positions.
    """
    ngrams = arrays.sliding_uint64(data)
    change_points = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for start in range(0, len(data) - window_size + 1, _WINDOWS_PER_CHUNK):
        hashes = arrays.mix64(
            ngrams[start : start + _WINDOWS_PER_CHUNK + window_size - 1].copy()
        )
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < window_size:
            step = min(span, window_size - span)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        changed = np.flatnonzero(arrays.group_start_mask(minimizers))
        change_points.append(start + changed)
        anchors.append(start + (minimizers[changed] & _POSITION_MASK).view(np.int64))
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)
    changed = arrays.group_start_mask(anchors)
    return change_points[changed], anchors[changed]


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    view = memoryview(data)
    hashes = [
        xxhash.xxh3_64_intdigest(view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)
