"""Batch tokenization using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from parcelwise.llm import arrays
from parcelwise.llm.arrays import RaggedArray

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_WORDS_PER_STRING = 128
_BYTES_PER_CALL = 2**17
_CHUNK_SIZE = 2**18
# The possible second-to-last bytes of non-ASCII whitespace characters in UTF-8.
_WHITESPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer stored as its JSON definition, so executors do not need a copy of the file."""

    definition: str
    splits_at_words: bool

    @classmethod
    def from_file(cls, path: str | None = None) -> Vocabulary:
        """Load a tokenizer file, defaulting to the byte-level BPE in ``$TOKENIZER_DIR``."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text(encoding="utf-8")
        return cls(definition, _is_plain_byte_level_bpe(json.loads(definition)))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as uint32 token IDs, without adding special tokens.

        Byte-level BPE never merges across the space before a word, so for those tokenizers each distinct word is
        encoded only once. This produces the same IDs several times faster.
        """
        data = arrays.ragged_from_strings(texts)
        if not self.splits_at_words or not len(data.values):
            return self._encode_each(data)
        boundaries = _find_word_boundaries(data)
        words = _to_arrow_strings(
            RaggedArray(data.values, boundaries)
        ).dictionary_encode()
        word_indices = RaggedArray(
            words.indices.to_numpy(), np.searchsorted(boundaries, data.offsets)
        )
        del boundaries
        return _expand_to_token_ids(
            word_indices,
            self._encode_words(arrays.ragged_from_strings(words.dictionary)),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since each Spark task gets one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        # Byte-level tokens use one character per byte, so string length equals byte length.
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    def _encode_each(self, texts: RaggedArray) -> RaggedArray:
        strings, ids = _to_arrow_strings(texts), []
        for start, end in arrays.split_ranges_by_size(texts.offsets, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                strings[start:end].to_pylist(), add_special_tokens=False
            )
            ids += [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return RaggedArray(
            np.concatenate([np.empty(0, np.uint32), *ids]),
            arrays.lengths_to_offsets([len(row) for row in ids]),
        )

    def _encode_words(self, words: RaggedArray) -> RaggedArray:
        """Concatenate words that tokenize independently, encode them, then split the IDs per word by byte offset."""
        boundaries = words.offsets[1:-1]
        starts_new_string = ~_is_safe_split(words.values, boundaries)
        starts_new_string[::_WORDS_PER_STRING] = True
        strings = RaggedArray(
            words.values,
            np.concatenate([[0], boundaries[starts_new_string], words.offsets[-1:]]),
        )
        ids = self._encode_each(strings).values
        return RaggedArray(
            ids,
            np.searchsorted(
                arrays.lengths_to_offsets(self._token_bytes[ids]), words.offsets
            ),
        )


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE that covers all byte values."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            token["content"].isascii()
            and " " not in token["content"]
            and not (token["lstrip"] or token["rstrip"])
            for token in definition["added_tokens"]
        )
    )


def _is_safe_split(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that hold a space preceded by a character known not to be whitespace."""
    prev_byte = data[positions - 1]
    follows_non_whitespace = (prev_byte > 0x20) & (
        (prev_byte < 0x80)
        | ~np.isin(data[positions - 2], _WHITESPACE_PENULTIMATE_BYTES)
    )
    return (data[positions] == 0x20) & follows_non_whitespace


def _find_word_boundaries(texts: RaggedArray) -> np.ndarray:
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    for start in range(2, len(texts.values), _CHUNK_SIZE):
        space_positions = start + np.flatnonzero(
            texts.values[start : start + _CHUNK_SIZE] == 0x20
        )
        is_boundary[space_positions] = _is_safe_split(texts.values, space_positions)
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _to_arrow_strings(texts: RaggedArray) -> pa.Array:
    buffers = [None, pa.py_buffer(texts.offsets), pa.py_buffer(texts.values)]
    return pa.Array.from_buffers(pa.large_string(), len(texts.offsets) - 1, buffers)


def _expand_to_token_ids(
    word_indices: RaggedArray, word_token_ids: RaggedArray
) -> RaggedArray:
    """Expand each text's word indices into the token IDs of those words."""
    ids, lengths = [], []
    for start, end in arrays.split_ranges_by_size(word_indices.offsets, _CHUNK_SIZE):
        offsets = word_indices.offsets[start : end + 1]
        chunk = word_token_ids.take(word_indices.values[offsets[0] : offsets[-1]])
        ids.append(chunk.values)
        lengths.append(np.diff(chunk.offsets[offsets - offsets[0]]))
    return RaggedArray(
        np.concatenate(ids), arrays.lengths_to_offsets(np.concatenate(lengths))
    )
