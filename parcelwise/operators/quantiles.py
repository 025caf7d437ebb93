"""Compute exact or approximate column quantiles without sorting or shuffling the values.

Spark's ``percentile`` gathers every distinct value of a column in one task. This module finds exact quantiles by
iterative histogram refinement instead. Values are counted in coarse bins (cells), and the few bins containing a target
rank are split into finer ones until the rank falls on a bin's minimum or maximum. The size of each
histogram is bounded by the precision of a double, not by the number of rows.

Approximate quantiles take a single pass using a ``RankSketch``. Unlike with ``percentile_approx``, no single task
merges all the partial results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from parcelwise.functions.expressions import array_of, number, quoted
from parcelwise.operators.filters import drop_incomplete_rows
from parcelwise.operators.rank_sketch import build_rank_sketches
from parcelwise.sources.workspace import materialize

QUARTILES = (0.25, 0.5, 0.75)

# Significant bits used to bin values in each pass. The last entry is a double's full precision.
CELL_BITS = (8, 20, 31, 42, 53)

# Maximum number of bins that one bin is split into by the next pass.
CELL_FAN_OUT = 2**12


@dataclass(frozen=True)
class Quantiles:
    """A column's non-missing value count and requested quantiles, which are None if the count is 0."""

    count: int
    values: tuple[float | None, ...]


def round_to_bits_sql(value: str, bits: int) -> str:
    """Return SQL that rounds a double to ``bits`` significant bits (Veltkamp splitting), preserving order."""
    if bits == CELL_BITS[-1]:
        return value
    scaled_sql = f"({value} * {number(2.0 ** (CELL_BITS[-1] - bits) + 1)})"
    return f"IF(abs({value}) < {number(2.0**960)}, {scaled_sql} - ({scaled_sql} - {value}), {value})"


@dataclass
class RankSearch:
    """Search state for a set of zero-based ranks in one column. ``found`` maps each resolved rank to its value.

    ``ranges`` holds the remaining candidate bins, and ``_places`` maps each unresolved rank to its offset among their values.
    """

    ranks_for: Callable[[int], Iterable[int]]
    count: int = 0
    found: dict[int, float] = field(default_factory=dict)
    ranges: list[tuple[float, float]] = field(default_factory=list)
    largest_cell: int = 0
    _places: dict[int, int] = field(default_factory=dict)

    def narrow(self, lows: np.ndarray, highs: np.ndarray, counts: np.ndarray) -> None:
        """Resolve ranks from an ascending histogram of candidate values, and set ``ranges`` to the bins to refine next."""
        if not self.count:
            self.count = int(counts.sum())
            self._places = {rank: rank for rank in self.ranks_for(self.count)}
        cumulative_counts = np.cumsum(counts)
        candidate_bins: list[int] = []
        offsets = {}
        for rank, offset in sorted(self._places.items()):
            bin_idx = int(np.searchsorted(cumulative_counts, offset, side="right"))
            offset_in_bin = offset - (cumulative_counts[bin_idx] - counts[bin_idx])
            if offset_in_bin == 0 or lows[bin_idx] == highs[bin_idx]:
                self.found[rank] = float(lows[bin_idx])
            elif offset_in_bin == counts[bin_idx] - 1:
                self.found[rank] = float(highs[bin_idx])
            else:
                if bin_idx not in candidate_bins:
                    candidate_bins.append(bin_idx)
                offsets[rank] = int(counts[candidate_bins[:-1]].sum() + offset_in_bin)
        self._places = offsets
        self.ranges = [(lows[bin_idx], highs[bin_idx]) for bin_idx in candidate_bins]
        self.largest_cell = int(counts[candidate_bins].max(initial=0))


def compute_order_statistics(
    df: DataFrame, columns: Sequence[str], ranks_for: Callable[[int], Iterable[int]]
) -> dict[str, RankSearch]:
    """Find each column's values at the ranks that ``ranks_for`` returns for its non-missing value count.

    Each pass covers all columns. ``df`` is scanned up to three times, so materialize it first if it is expensive to
    compute; later passes read only the few remaining candidate values.
    """
    searches = {f"c{index}": RankSearch(ranks_for) for index in range(len(columns))}
    candidates_df = df.selectExpr(
        *(
            f"CAST({quoted(name)} AS double) AS {alias}"
            for name, alias in zip(columns, searches)
        )
    )
    pending = _refine_searches(candidates_df, searches, CELL_BITS[0])
    for completed_passes, bits in enumerate(CELL_BITS[1:], start=1):
        if not pending:
            break
        candidates_df = candidates_df.selectExpr(
            *(
                f"{_null_outside_ranges_sql(alias, s.ranges)} AS {alias}"
                for alias, s in pending.items()
            )
        )
        if all(search.largest_cell <= CELL_FAN_OUT for search in pending.values()):
            bits = CELL_BITS[-1]
        elif completed_passes == 2:
            candidates_df = materialize(candidates_df.dropna(how="all"))
        pending = _refine_searches(candidates_df, pending, bits)
    return dict(zip(columns, searches.values()))


def _refine_searches(
    df: DataFrame, searches: dict[str, RankSearch], bits: int
) -> dict[str, RankSearch]:
    """Run one histogram pass for ``searches``, keyed by column alias, and return those still unresolved."""
    aliases = list(searches)
    if aliases:
        unpivoted_df = df.selectExpr(
            f"posexplode({array_of(aliases)}) AS (slot, value)"
        )
        by_bin = drop_incomplete_rows(unpivoted_df, ["value"]).groupBy(
            "slot", expr(f"{round_to_bits_sql('value', bits)} AS cell")
        )
        histograms_df = by_bin.agg(
            expr("min(value) AS low"),
            expr("max(value) AS high"),
            expr("count(*) AS size"),
        )
        for index, histogram in (
            histograms_df.toArrow().to_pandas().sort_values("low").groupby("slot")
        ):
            searches[aliases[index]].narrow(
                *(histogram[name].to_numpy() for name in ("low", "high", "size"))
            )
    return {alias: search for alias, search in searches.items() if search.ranges}


def _null_outside_ranges_sql(value: str, ranges: Iterable[tuple[float, float]]) -> str:
    predicates = (
        f"{value} >= {number(low)} AND {value} <= {number(high)}"
        for low, high in ranges
    )
    return f"IF({' OR '.join(predicates)}, {value}, NULL)"


def compute_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = QUARTILES,
    exact: bool = True,
) -> dict[str, Quantiles]:
    """Compute quantiles by linear interpolation at position ``p * (n - 1)`` of each column's sorted values.

    If ``exact`` is false, the rank error is at most ``n / 1000``. Counts are always exact.
    """
    check_probabilities(probabilities)

    def get_neighbouring_ranks(count: int) -> set[int]:
        return {
            round_func(p * (count - 1))
            for p in probabilities
            for round_func in (math.floor, math.ceil)
        }

    def interpolate_quantiles(
        count: int, value_at: Callable[[int], float]
    ) -> Quantiles:
        def interpolate(position: float) -> float:
            lower = value_at(math.floor(position))
            upper = value_at(math.ceil(position))
            return lower if lower == upper else lower + (upper - lower) * (position % 1)

        return Quantiles(
            count,
            tuple(
                interpolate(p * (count - 1)) if count else None for p in probabilities
            ),
        )

    if exact:
        searches = compute_order_statistics(df, columns, get_neighbouring_ranks)
        return {
            name: interpolate_quantiles(search.count, search.found.__getitem__)
            for name, search in searches.items()
        }
    return {
        name: interpolate_quantiles(sketch.total, sketch.value_at)
        for name, sketch in build_rank_sketches(df, columns).items()
    }


def check_probabilities(probabilities: Iterable[float]) -> None:
    """Raise ``ValueError`` unless every probability is in [0, 1]."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("probabilities must be from 0 to 1")
