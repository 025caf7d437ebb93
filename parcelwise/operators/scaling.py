"""Per-column feature scaling that preserves missing values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from parcelwise.fitted import Fitted
from parcelwise.functions.expressions import measured, number
from parcelwise.operators.columns import with_expressions

Scaling = Literal["standard", "minmax"]


class ColumnSummary(NamedTuple):
    """A column's summary statistics; all but the counts are None if it has no values."""

    rows: int
    values: int
    mean: float | None
    deviation: float | None
    low: float | None
    high: float | None

    @property
    def is_constant(self) -> bool:
        """Whether the column has values and they are all equal."""
        return self.values > 0 and self.low == self.high


def summarize(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnSummary]:
    """Summarize the columns in one aggregation. A constant column's mean and population standard deviation are exact."""
    stats_exprs = (
        f"struct(count(*), count({v}), avg({v}), stddev_pop({v}), min({v}), max({v}))"
        for v in map(measured, columns)
    )
    summaries = map(ColumnSummary._make, df.selectExpr(*stats_exprs).first() or ())
    return {
        name: (
            summary._replace(mean=summary.low, deviation=0.0)
            if summary.is_constant
            else summary
        )
        for name, summary in zip(columns, summaries)
    }


@dataclass(frozen=True)
class Scaler(Fitted):
    """Maps each column to ``(value - offset) / span``.

    A column that was constant when fitted scales to 0; one that had no values scales to null.
    """

    offsets: dict[str, float | None]
    spans: dict[str, float | None]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], method: Scaling = "standard"
    ) -> Scaler:
        """Fit a standard (z-score) or min-max scaler."""
        return {"standard": cls.standard, "minmax": cls.minmax}[method](
            summarize(df, columns)
        )

    @classmethod
    def standard(cls, summaries: Mapping[str, ColumnSummary]) -> Scaler:
        """Build a scaler that standardizes the summarized data to mean 0 and standard deviation 1."""
        return cls(
            {n: s.mean for n, s in summaries.items()},
            {n: s.deviation for n, s in summaries.items()},
        )

    @classmethod
    def minmax(cls, summaries: Mapping[str, ColumnSummary]) -> Scaler:
        """Build a scaler that maps the summarized data to [0, 1]. Values outside the fitted range are not clipped."""
        spans = {
            name: s.high - s.low if s.values else None for name, s in summaries.items()
        }
        return cls({name: s.low for name, s in summaries.items()}, spans)

    @classmethod
    def identity(cls, columns: Iterable[str]) -> Scaler:
        """Build a scaler that leaves values unchanged."""
        offsets = dict.fromkeys(columns, 0.0)
        return cls(offsets, dict.fromkeys(offsets, 1.0))

    @property
    def columns(self) -> list[str]:
        """The scaled columns, in order."""
        return list(self.offsets)

    def part(self, columns: Sequence[str]) -> Scaler:
        """Return a copy of this scaler restricted to ``columns``."""
        return Scaler(
            {name: self.offsets[name] for name in columns},
            {name: self.spans[name] for name in columns},
        )

    def scaled(self, name: str) -> str:
        """Return the SQL expression that scales one column."""
        offset = self.offsets[name]
        span = self.spans[name]
        value = measured(name)
        if span == 0:
            return f"IF({value} IS NULL, NULL, 0D)"
        return (
            value
            if (offset, span) == (0, 1)
            else f"(({value} - {number(offset)}) / {number(span)})"
        )

    def evaluate(self, name: str, values: np.ndarray) -> np.ndarray:
        """Apply the same scaling as ``scaled`` to a local NumPy array, with NaN representing null."""
        offset = np.float64(self.offsets[name])
        span = np.float64(self.spans[name])
        return values * 0.0 if span == 0 else (values - offset) / span

    def transform(
        self, df: DataFrame, output_columns: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Scale the columns in place, or write the results to the columns named in ``output_columns``."""
        return with_expressions(
            df,
            {
                (output_columns or {}).get(name, name): self.scaled(name)
                for name in self.columns
            },
        )
