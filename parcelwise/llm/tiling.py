"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

_MODULUS = 2**61 - 1
_BASE = 1_000_003


class Tile(NamedTuple):
    """A match of ``length`` consecutive tokens between an item and a text."""

    item_start: int
    text_start: int
    length: int


class _MarkableTokens:
    """A token sequence whose marked tokens can no longer be matched."""

    def __init__(self, tokens: Sequence[int]):
        self.tokens = tokens
        self.marked = bytearray(len(tokens))

    def windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Yield the start index and rolling hash of each unmarked window of ``length`` tokens."""
        outgoing_weight = pow(_BASE, length, _MODULUS)
        rolling_hash = run_length = 0
        for end, token in enumerate(self.tokens):
            if self.marked[end]:
                rolling_hash = run_length = 0
                continue
            rolling_hash = rolling_hash * _BASE + token
            run_length = run_length + 1
            if run_length > length:
                rolling_hash -= outgoing_weight * self.tokens[end - length]
            rolling_hash %= _MODULUS
            if run_length >= length:
                yield end - length + 1, rolling_hash

    def run(self, start: int, length: int) -> Sequence[int]:
        return self.tokens[start : start + length]

    def is_free(self, start: int, length: int) -> bool:
        # Checking the endpoints is enough: earlier tiles are at least as long, so any overlap covers one of them.
        return not (self.marked[start] or self.marked[start + length - 1])

    def mark(self, start: int, length: int) -> None:
        self.marked[start : start + length] = b"\1" * length


def greedy_string_tiling(
    item: Sequence[int], text: Sequence[int], min_length: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest unmarked common substring, down to ``min_length`` tokens.

    Tiles never overlap in either sequence and may appear in any order. Ties are broken by the earliest position in
    the item, then in the text. The match length is found by binary search, so repetitive texts add no extra cost.
    """
    item_tokens = _MarkableTokens(item)
    text_tokens = _MarkableTokens(text)
    tiles: list[Tile] = []
    max_length = min(len(item), len(text))
    while (
        max_length := _longest_match_length(
            item_tokens, text_tokens, min_length, max_length
        )
    ) >= min_length:
        for tile in _find_matches(item_tokens, text_tokens, max_length):
            item_tokens.mark(tile.item_start, max_length)
            text_tokens.mark(tile.text_start, max_length)
            tiles.append(tile)
    return tiles


def _longest_match_length(
    item: _MarkableTokens, text: _MarkableTokens, min_length: int, max_length: int
) -> int:
    best_length = min_length - 1
    while best_length < max_length:
        length = (best_length + max_length + 1) // 2
        if next(_find_matches(item, text, length), None):
            best_length = length
        else:
            max_length = length - 1
    return best_length


def _find_matches(
    item: _MarkableTokens, text: _MarkableTokens, length: int
) -> Iterator[Tile]:
    """Yield matches of ``length`` tokens, each still unmarked at the time it is yielded."""
    starts_by_hash: dict[int, list[int]] = {}
    for start, rolling_hash in text.windows(length):
        starts_by_hash.setdefault(rolling_hash, []).append(start)
    for start, rolling_hash in list(item.windows(length)):
        for text_start in starts_by_hash.get(rolling_hash, ()):
            if not item.is_free(start, length):
                break
            if text.is_free(text_start, length) and item.run(start, length) == text.run(
                text_start, length
            ):
                yield Tile(start, text_start, length)
