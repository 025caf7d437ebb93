"""Split texts into passages and encode each passage as a fixed-size feature vector."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from parcelwise.llm import arrays
from parcelwise.llm.arrays import RaggedArray

# Byte classes for the frequency features. All unlisted bytes share one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    *(char.encode() for char in string.punctuation),
)
_BYTE_TO_CLASS = np.array(
    [
        sum(k * (byte in byte_class) for k, byte_class in enumerate(_BYTE_CLASSES, 1))
        for byte in range(256)
    ]
)
_MAX_WORD_LENGTH = 12
_WORD_BUCKETS = 32

NUM_FEATURES = 1 + len(_BYTE_CLASSES) + _MAX_WORD_LENGTH + _WORD_BUCKETS + 3


def encode_passages(texts: pa.Array, passage_words: int) -> RaggedArray:
    """Return one vector of ``NUM_FEATURES`` values per passage, grouped by text.

    Each text is split evenly into passages of at most ``passage_words`` words that together cover all its bytes. A
    text without words yields one passage. The features are the relative frequencies of byte classes, word lengths
    and hashed words, the distinct-word ratio, the fraction of bigrams not seen earlier in the text, and passage length.
    """
    text_bytes = arrays.ragged_from_strings(texts)
    starts, ends = arrays.find_word_spans(
        text_bytes, arrays.is_not_whitespace(text_bytes.values)
    )
    words = RaggedArray(
        arrays.hash_spans(text_bytes.values, starts, ends),
        np.searchsorted(starts, text_bytes.offsets),
    )

    n_passages = np.maximum(-(-words.lengths // passage_words), 1)
    text_index = np.repeat(np.arange(len(n_passages)), n_passages)
    passage_index = arrays.ranges(np.zeros_like(n_passages), n_passages)
    word_offsets = (
        words.offsets[text_index]
        + passage_index * words.lengths[text_index] // n_passages[text_index]
    )
    byte_offsets = text_bytes.offsets[text_index]
    byte_offsets[passage_index > 0] = starts[word_offsets[passage_index > 0]]
    n_words = np.diff(word_offsets, append=len(starts))
    n_bytes = np.diff(byte_offsets, append=len(text_bytes.values))

    words_by_passage = RaggedArray(words.values, arrays.lengths_to_offsets(n_words))
    features = [
        _sqrt_frequencies(
            _BYTE_TO_CLASS[text_bytes.values], 1 + len(_BYTE_CLASSES), n_bytes
        ),
        _sqrt_frequencies(
            np.minimum(ends - starts, _MAX_WORD_LENGTH) - 1, _MAX_WORD_LENGTH, n_words
        ),
        _sqrt_frequencies(
            words.values.view(np.int64) & (_WORD_BUCKETS - 1), _WORD_BUCKETS, n_words
        ),
        words_by_passage.distinct().lengths / np.maximum(n_words, 1),
        words_by_passage.where(_is_new_bigram(words)).lengths / np.maximum(n_words, 1),
        np.log1p(n_words) / np.log1p(passage_words),
    ]
    return RaggedArray(
        np.column_stack(features).astype(np.float32),
        arrays.lengths_to_offsets(n_passages),
    )


def _sqrt_frequencies(
    categories: np.ndarray, n_categories: int, group_sizes: np.ndarray
) -> np.ndarray:
    """Return the square root of each category's relative frequency in consecutive groups of the given sizes."""
    bin_indices = (
        np.repeat(np.arange(len(group_sizes)) * n_categories, group_sizes) + categories
    )
    counts = np.bincount(
        bin_indices, minlength=len(group_sizes) * n_categories
    ).reshape(-1, n_categories)
    return np.sqrt(counts / np.maximum(group_sizes, 1)[:, None])


def _is_new_bigram(words: RaggedArray) -> np.ndarray:
    """Return a mask of the words that end the first occurrence of a bigram in their text."""
    previous = np.roll(words.values, 1)
    previous[words.offsets[:-1][words.lengths > 0]] = 0
    text_index = np.repeat(
        np.arange(len(words.lengths), dtype=np.uint64), words.lengths
    )
    bigram_hashes = arrays.mix64(previous + text_index) + words.values
    order = np.argsort(bigram_hashes)
    is_new = np.zeros(len(bigram_hashes), bool)
    is_new[
        np.minimum.reduceat(
            order, np.flatnonzero(arrays.group_start_mask(bigram_hashes[order]))
        )
    ] = True
    return is_new
