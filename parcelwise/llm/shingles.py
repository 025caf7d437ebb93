"""Convert documents to sets of word shingles, with IDs that sort the rarest shingles first."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from parcelwise.llm import arrays
from parcelwise.llm.arrays import RaggedArray

_NUM_COUNTERS = 2**20
_NUM_STRIPES = 256
_COUNTERS_PER_STRIPE = _NUM_COUNTERS // _NUM_STRIPES
# A shingle ID is a frequency level (0 to 63) followed by this many hash bits.
_HASH_BITS = 57


@dataclass(frozen=True)
class Shingler:
    """Converts texts to sets of ``size``-word shingles, lowercasing A-Z and splitting on ASCII whitespace.

    ``commonness`` is a fixed-size table of log-scaled word counts, indexed by hash. A shingle is no more frequent
    than its rarest word, so the table gives a good frequency ordering without counting the shingles themselves.
    The ordering only affects join performance.
    """

    size: int
    commonness: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, size: int) -> Shingler:
        """Compute word frequencies over all rows of the ``text`` column, which must not contain nulls."""
        counts = texts.select("text").mapInArrow(
            _count_words, "stripe long, counters array<long>, counts array<long>"
        )
        stripes = counts.groupBy("stripe").applyInArrow(
            _sum_stripe, "stripe long, levels binary"
        )
        frequency_levels = np.zeros((_NUM_STRIPES, _COUNTERS_PER_STRIPE), np.uint8)
        for stripe, levels in stripes.collect():
            frequency_levels[stripe] = np.frombuffer(levels, np.uint8)
        return cls(size, frequency_levels.ravel())

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct shingle IDs in ascending order.

        A text with fewer than ``size`` words produces one shingle, or none if it has no words.
        """
        words = _pad_rows(_hash_lowercase_words(texts), self.size)
        shingles = arrays.hash_ngrams(words, self.size)
        shingle_starts = arrays.ranges(words.offsets[:-1], shingles.lengths)
        levels = self.commonness[_counter_index(words.values)]
        min_levels = np.minimum.reduce(
            [levels[offset:][shingle_starts] for offset in range(self.size)]
        )
        shingle_ids = min_levels.astype(np.uint64) << _HASH_BITS | shingles.values >> (
            64 - _HASH_BITS
        )
        return RaggedArray(shingle_ids.view(np.int64), shingles.offsets).distinct()


def _hash_lowercase_words(texts: pa.Array) -> RaggedArray:
    lowercased = arrays.ragged_from_strings(pc.ascii_lower(texts))
    return arrays.hash_words(lowercased, arrays.is_not_whitespace(lowercased.values))


def _pad_rows(words: RaggedArray, min_length: int) -> RaggedArray:
    pad_lengths = np.where(
        words.lengths > 0, np.maximum(min_length - words.lengths, 0), 0
    )
    values = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    return RaggedArray(values, arrays.lengths_to_offsets(words.lengths + pad_lengths))


def _counter_index(word_hashes: np.ndarray) -> np.ndarray:
    return word_hashes.view(np.int64) & (_NUM_COUNTERS - 1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_COUNTERS, np.int64)
    for batch in arrays.slice_text_batches(batches):
        np.add.at(
            counts, _counter_index(_hash_lowercase_words(batch["text"]).values), 1
        )
    nonzero = np.flatnonzero(counts)
    stripes, sizes = np.unique(nonzero // _COUNTERS_PER_STRIPE, return_counts=True)
    offsets = arrays.lengths_to_offsets(sizes)
    counters = RaggedArray(nonzero % _COUNTERS_PER_STRIPE, offsets).to_arrow()
    yield pa.record_batch(
        {
            "stripe": stripes,
            "counters": counters,
            "counts": RaggedArray(counts[nonzero], offsets).to_arrow(),
        }
    )


def _sum_stripe(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_COUNTERS_PER_STRIPE, np.int64)
    for batch in batches:
        np.add.at(
            counts,
            batch["counters"].flatten().to_numpy(),
            batch["counts"].flatten().to_numpy(),
        )
    levels = np.minimum(1.5 * np.log2(1 + counts), 63).astype(np.uint8)
    yield pa.record_batch({"stripe": [key[0].as_py()], "levels": [levels.tobytes()]})
