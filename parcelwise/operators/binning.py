"""Binning of numeric columns."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, try_element_at

from parcelwise.fitted import Fitted
from parcelwise.functions.expressions import array_of, measured, number
from parcelwise.operators.quantiles import compute_quantiles


@dataclass(frozen=True)
class Bands(Fitted):
    """Labelled bins of ``column``, defined by ascending ``edges``.

    Bins are right-inclusive, and the first bin also includes its lower edge. Missing values get no bin.
    Neither do values outside the outer edges, unless ``open_ended`` is set.
    """

    column: str
    edges: list[float | None]
    labels: list[str]
    open_ended: bool = False

    def __post_init__(self) -> None:
        if not self.labels or len(self.edges) != len(self.labels) + 1:
            raise ValueError("bands need one edge more than they have labels")
        if None not in self.edges and self.edges != sorted(self.edges):
            raise ValueError("band edges must be ascending")

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, count: int = 4, open_ended: bool = False
    ) -> Bands:
        """Fit roughly equal-frequency bins from the column's exact quantiles, labelled by their edges."""
        edges = compute_quantiles(df, [column], [i / count for i in range(count + 1)])[
            column
        ].values
        labels = [
            "" if low is None else f"{low:.12g}-{high:.12g}"
            for low, high in pairwise(edges)
        ]
        return cls(column, list(edges), labels, open_ended)

    def band(self) -> Column:
        """Return the 1-based bin number."""
        edges = (
            [-float("inf"), *self.edges[1:-1], float("inf")]
            if self.open_ended
            else self.edges
        )
        value = measured(self.column)
        cases = " ".join(
            f"WHEN {value} <= {number(edge)} THEN {n}"
            for n, edge in enumerate(edges[1:], start=1)
        )
        return expr(f"CASE WHEN {value} < {number(edges[0])} THEN NULL {cases} END")

    def label(self) -> Column:
        """Return the bin's label."""
        return try_element_at(lit(self.labels), self.band())

    def lower_edge(self) -> Column:
        """Return the bin's lower edge."""
        return try_element_at(expr(array_of(map(number, self.edges[:-1]))), self.band())

    def upper_edge(self) -> Column:
        """Return the bin's upper edge."""
        return try_element_at(expr(array_of(map(number, self.edges[1:]))), self.band())

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the bin label as ``<column>_binned``."""
        return df.withColumn(f"{self.column}_binned", self.label())
