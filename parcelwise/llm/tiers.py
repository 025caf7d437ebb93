"""Pack a pool of documents, given their lengths, into sequences of several context sizes."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple


class Piece(NamedTuple):
    """A document slice of ``length`` tokens from ``start``, at ``offset`` in a sequence of context size ``tier``."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int
    tier: int


class _Segment(NamedTuple):
    length: int
    document: int
    start: int


class _TierQueues:
    """Per-tier queues of pending segments, sorted by ascending length."""

    def __init__(self, tiers: Sequence[int]):
        self._tiers = tiers
        self.waiting: dict[int, list[_Segment]] = {tier: [] for tier in tiers}

    def route(self, segment: _Segment) -> None:
        """Enqueue a segment in the smallest tier that can hold it."""
        insort(
            self.waiting[self._tiers[bisect_left(self._tiers, segment.length)]], segment
        )

    def take_longest(self, capacity: int) -> _Segment | None:
        """Pop the longest segment in any tier that fits in ``capacity``, or return None if none fits."""
        for queue in reversed(self.waiting.values()):
            if num_fitting := bisect_left(queue, (capacity + 1,)):
                return queue.pop(num_fitting - 1)
        return None

    def cut_shortest(self, capacity: int) -> _Segment | None:
        """Split off the first ``capacity`` tokens of the shortest segment and requeue the remainder.

        The shortest segment must be longer than ``capacity``.
        """
        for queue in filter(None, self.waiting.values()):
            length, document, start = queue.pop(0)
            self.route(_Segment(length - capacity, document, start + capacity))
            return _Segment(capacity, document, start)
        return None


def pack_pool(
    lengths: Sequence[int], tiers: Sequence[int], max_padding: int
) -> Iterator[Piece]:
    """Pack documents one tier at a time, largest first. ``tiers`` must be in ascending order.

    Each document fills as many sequences of the largest tier as it can, and its remainder is queued in a tier. Each
    tier is packed first-fit decreasing, with gaps filled from the smaller tiers. A segment is split only when no
    whole segment fits a gap; in the largest tier, gaps of up to ``max_padding`` tokens are left as padding instead.
    A sequence that fills no tier exactly is assigned to the largest, so the smaller tiers never contain padding.
    """
    max_tier = tiers[-1]
    queues = _TierQueues(tiers)
    sequence_ids = count()
    for document, length in enumerate(lengths):
        remainder = length % max_tier
        for start in range(0, length - remainder, max_tier):
            yield Piece(document, start, max_tier, next(sequence_ids), 0, max_tier)
        if remainder:
            queues.route(_Segment(remainder, document, length - remainder))

    for tier in reversed(tiers):
        while queues.waiting[tier]:
            segments = _fill_sequence(
                queues, tier, max_padding if tier == max_tier else 0
            )
            size = sum(segment.length for segment in segments)
            sequence_id, offset = next(sequence_ids), 0
            for length, document, start in segments:
                yield Piece(
                    document,
                    start,
                    length,
                    sequence_id,
                    offset,
                    size if size in tiers else max_tier,
                )
                offset += length


def _fill_sequence(
    queues: _TierQueues, capacity: int, max_padding: int
) -> list[_Segment]:
    segments = []
    while segment := queues.take_longest(capacity) or (
        queues.cut_shortest(capacity) if capacity > max_padding else None
    ):
        segments.append(segment)
        capacity -= segment.length
    return segments
