"""NumPy views of Arrow batches, and the hashing of words and word n-grams that tasks do on them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SLICE_BYTES = 2**19
# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class RaggedArray(NamedTuple):
    """Rows of any length: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> Iterator[np.ndarray]:
        """A view of each row."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def take(self, rows: np.ndarray) -> RaggedArray:
        """The given rows, in that order."""
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        return RaggedArray(
            self.values[ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def where(self, keep: np.ndarray) -> RaggedArray:
        """The same rows with only the values that the mask keeps."""
        kept = np.flatnonzero(keep)
        return RaggedArray(self.values[kept], np.searchsorted(kept, self.offsets))

    def distinct(self) -> RaggedArray:
        """Each row's distinct values, in rising order."""
        ordered = RaggedArray(self.values.copy(), self.offsets)
        for row in ordered.rows():
            row.sort()
        new = group_start_mask(ordered.values)
        new[self.offsets[:-1][self.lengths > 0]] = True
        return ordered.where(new)

    def to_arrow(self) -> pa.ListArray:
        """The rows, of 64-bit values, as arrays of longs."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )


def ragged_from_lists(lists: pa.ListArray) -> RaggedArray:
    """The rows of an Arrow column of arrays."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return RaggedArray(lists.flatten().to_numpy(), offsets - offsets[0])


def ragged_from_strings(texts: pa.Array) -> RaggedArray:
    """The bytes of an Arrow column of strings or binaries without nulls. Nothing is copied."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True for the first row and for each that differs from the row before."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def split_ranges_by_size(offsets: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Row ranges that each hold about ``size`` values, or one longer row."""
    return list(
        pairwise(
            [
                *np.flatnonzero(group_start_mask(offsets[:-1] // size)).tolist(),
                len(offsets) - 1,
            ]
        )
    )


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in slices with so little ``text`` that working arrays stay in the processor's cache."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            ragged_from_strings(batch["text"]).offsets, _SLICE_BYTES
        ):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Recut batches that are sorted by numeric ``keys`` so that no group is split, and list each one's groups.

    For many small groups of bounded size, on which a grouped UDF would spend its time starting up.
    """
    unfinished = None
    for batch in batches:
        batch = batch if unfinished is None else pa.concat_batches([unfinished, batch])
        starts = np.flatnonzero(
            group_start_mask(*(batch[key].to_numpy() for key in keys))
        ).tolist()
        unfinished = batch.slice(starts[-1])
        if starts[-1]:
            yield batch.slice(0, starts[-1]), [
                slice(*bounds) for bounds in pairwise(starts)
            ]
    if unfinished is not None:
        yield unfinished, [slice(0, len(unfinished))]


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, with zeros beyond the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def is_not_whitespace(data: np.ndarray) -> np.ndarray:
    """True for the bytes other than space, tab and the line and page breaks of ASCII."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def find_word_spans(
    texts: RaggedArray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of ``in_word`` bytes start and end. No run continues into the next text."""
    joined = np.zeros(len(in_word) + 1, bool)
    joined[1:-1] = in_word[1:] & in_word[:-1]
    joined[texts.offsets] = False
    return (
        np.flatnonzero(in_word & ~joined[:-1]),
        np.flatnonzero(in_word & ~joined[1:]) + 1,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of bytes."""
    limbs = (ends - starts + 7) >> 3
    places = 8 * ranges(np.zeros_like(starts), limbs)
    left = np.repeat(ends - starts, limbs) - places
    content = sliding_uint64(data)[np.repeat(starts, limbs) + places] << (
        8 * np.maximum(8 - left, 0)
    ).view(np.uint64)
    sums = np.cumsum(mix64(mix64(content) + left.view(np.uint64) * _GOLDEN_RATIO_64))
    return np.diff(sums[np.cumsum(limbs) - 1], prepend=np.uint64(0))


def hash_words(texts: RaggedArray, in_word: np.ndarray) -> RaggedArray:
    """The hashes of each text's words, which are its runs of ``in_word`` bytes."""
    starts, ends = find_word_spans(texts, in_word)
    return RaggedArray(
        hash_spans(texts.values, starts, ends), np.searchsorted(starts, texts.offsets)
    )


def hash_ngrams(words: RaggedArray, size: int) -> RaggedArray:
    """The hashes of each row's runs of ``size`` words, in order. A shorter row has none."""
    counts = np.maximum(words.lengths - size + 1, 0)
    firsts = ranges(words.offsets[:-1], counts)
    hashes = np.zeros(len(firsts), np.uint64)
    for place in range(size):
        hashes = hashes * _GOLDEN_RATIO_64 + words.values[place:][firsts]
    return RaggedArray(mix64(hashes), lengths_to_offsets(counts))
