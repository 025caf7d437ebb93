"""Reproducible k-means over a small number of numeric and categorical features.

MLlib's k-means is sensitive to partitioning, makes dozens of passes and fits one model from a single
initialization. Here one aggregation summarizes the data into a bounded grid of weighted cells, as in BIRCH
(Zhang, Ramakrishnan and Livny, 1996), which makes it cheap to try many initializations. Lloyd's algorithm then
refines the best one on the full data in a few iterations, each a single aggregation shared by all models.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from parcelwise.fitted import Fitted
from parcelwise.functions.expressions import array_of, number, quoted, weighted_sum
from parcelwise.models.centres import (
    MAX_STEPS,
    STABLE_DECIMALS,
    GroupStats,
    find_initial_centres,
    has_converged,
    update_centres,
)
from parcelwise.operators.columns import select_columns, with_expressions
from parcelwise.operators.encoding import Indicators
from parcelwise.operators.sampling import SEED
from parcelwise.operators.scaling import Scaler, Scaling
from parcelwise.session import run_concurrently

# GRID_CELLS is the target number of cells per combination of category levels. The grid is coarsened until the
# cell means hold at most MAX_GRID_VALUES values in total.
GRID_CELLS = 32_768
MAX_GRID_VALUES = 2**22
MAX_CELLS_PER_AXIS = 256

# Grid range for each scaling method. Out-of-range values are clamped to the outermost cells.
_GRID_SPAN = {"standard": (-3.5, 3.5), "minmax": (0.0, 1.0)}


class ClusterSpec(NamedTuple):
    """Cluster count and feature columns. A fit yields fewer clusters only if there are too few distinct points."""

    clusters: int
    measures: tuple[str, ...]
    categories: tuple[str, ...] = ()


@dataclass(frozen=True)
class FeatureSpace(Fitted):
    """Scaled numeric features, with missing values set to 0, followed by one-hot encoded categorical features."""

    scaler: Scaler
    categories: Indicators

    @property
    def measure_inputs(self) -> list[str]:
        """SQL references to the scaled numeric columns added by ``locate``."""
        return [quoted(f"_scaled_{name}") for name in self.scaler.columns]

    @property
    def level_inputs(self) -> list[str]:
        """SQL references to the level index columns added by ``locate``."""
        return [quoted(f"_level_{name}") for name in self.categories.levels]

    @property
    def level_counts(self) -> list[int]:
        """The number of levels in each categorical feature."""
        return [len(levels) for levels in self.categories.levels.values()]

    def part(self, spec: ClusterSpec) -> FeatureSpace:
        """Return the subspace containing only the columns in ``spec``."""
        levels = {name: self.categories.levels[name] for name in spec.categories}
        return FeatureSpace(self.scaler.part(spec.measures), Indicators(levels))

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the scaled value and level index columns used by this space and its subspaces."""
        scaled = {
            f"_scaled_{name}": f"coalesce({self.scaler.scaled(name)}, 0D)"
            for name in self.scaler.columns
        }
        levels = {
            f"_level_{name}": self.categories.level_number(name)
            for name in self.categories.levels
        }
        return with_expressions(df, scaled).withColumns(levels)

    def nearest(self, centres: Sequence[Sequence[float]]) -> str:
        """Return SQL for the index of the nearest centre. Requires the columns added by ``locate``."""
        if len(centres) < 2:
            return "0"
        scores = array_of(map(self._distance_less_own_norm, np.array(centres)))
        return f"coalesce(CAST(array_position({scores}, array_min({scores})) AS int) - 1, 0)"

    def _distance_less_own_norm(self, centre: np.ndarray) -> str:
        measure_weights, *level_weights = np.split(
            -2 * centre, np.cumsum([len(self.measure_inputs), *self.level_counts])[:-1]
        )
        lookups = (
            f"{array_of(map(number, [0, *weights]))}[{level}]"
            for weights, level in zip(level_weights, self.level_inputs)
        )
        return " + ".join(
            [
                weighted_sum(self.measure_inputs, measure_weights, centre @ centre),
                *lookups,
            ]
        )

    def grid_cell(self, low: float, high: float) -> str:
        """Return SQL for a row's cell ID in a grid from ``low`` to ``high``, using the columns added by ``locate``.

        The grid is only used for initialization. If it has too few cells, level combinations are hashed into shared
        cells, and trailing numeric features are not binned.
        """
        num_measures = len(self.measure_inputs)
        radices = [num_levels + 1 for num_levels in self.level_counts]
        max_cells = max(1, MAX_GRID_VALUES // max(num_measures + sum(radices), 1))
        if math.prod(radices) > max_cells:
            return f"pmod(hash({', '.join(self.level_inputs)}), {max_cells})"
        cell_budget = max_cells // math.prod(radices)
        exponent = 1 / max(num_measures, 1)
        num_bins = max(
            2,
            min(
                MAX_CELLS_PER_AXIS,
                round(GRID_CELLS**exponent),
                int(cell_budget**exponent),
            ),
        )
        binned_columns = [
            column
            for axis, column in enumerate(self.measure_inputs, start=1)
            if num_bins**axis <= cell_budget
        ]
        positions = (
            f"({column} - {number(low)}) * {number(num_bins / (high - low))}"
            for column in binned_columns
        )
        bin_ids = (
            f"CAST(least(greatest({position}, 0), {num_bins - 1}) AS int)"
            for position in positions
        )
        cell_id = (
            " + ".join(
                f"{bin_id} * {num_bins**axis}" for axis, bin_id in enumerate(bin_ids)
            )
            or "0"
        )
        for level, radix in zip(self.level_inputs, radices):
            cell_id = f"({cell_id}) * {radix} + {level}"
        return f"CAST({cell_id} AS int)"


@dataclass(frozen=True)
class Clustering(Fitted):
    """A fitted k-means model and its training statistics. Clusters are numbered in ascending order of their means."""

    space: FeatureSpace
    centres: list[list[float]]
    sizes: list[int]
    within_ss: float
    total_ss: float

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        num_clusters: int,
        measures: Sequence[str],
        categories: Sequence[str] = (),
        **options,
    ) -> Clustering:
        """Fit a single k-means model. ``options`` are passed to ``fit_clusterings``."""
        return fit_clusterings(
            train,
            [ClusterSpec(num_clusters, tuple(measures), tuple(categories))],
            **options,
        )[0]

    def transform(self, df: DataFrame, name: str = "cluster_id") -> DataFrame:
        """Add a non-null column with the index of each row's nearest centre."""
        assigned_df = with_expressions(
            self.space.locate(df), {name: self.space.nearest(self.centres)}
        )
        return select_columns(assigned_df, dict.fromkeys([*df.columns, name]))


def fit_clusterings(
    train: DataFrame,
    specs: Sequence[ClusterSpec],
    scaling: Scaling = "standard",
    seed: int = SEED,
) -> list[Clustering]:
    """Fit several models in shared passes. ``train`` is scanned repeatedly, so materialize it if it is expensive."""
    measures = list(dict.fromkeys(name for spec in specs for name in spec.measures))
    categories = list(dict.fromkeys(name for spec in specs for name in spec.categories))
    fit_tasks = [
        lambda: Scaler.fit(train, measures, scaling),
        lambda: Indicators.fit(train, categories),
    ]
    full_space = FeatureSpace(*run_concurrently(train.sparkSession, fit_tasks))
    features_df = full_space.locate(train)
    spaces = {spec: full_space.part(spec) for spec in specs}

    unique_spaces = {
        (spec.measures, spec.categories): space for spec, space in spaces.items()
    }
    grids = _aggregate_by_label(
        features_df,
        [
            (space, space.grid_cell(*_GRID_SPAN[scaling]))
            for space in unique_spaces.values()
        ],
    )
    cell_stats = {
        columns: group_stats for columns, (group_stats, _) in zip(unique_spaces, grids)
    }
    active_centres = {
        spec: find_initial_centres(
            cell_stats[spec.measures, spec.categories], spec.clusters, seed
        )
        for spec in specs
        if cell_stats
    }

    models = {spec: Clustering(spaces[spec], [], [], 0.0, 0.0) for spec in specs}
    for iteration in count():
        if not active_centres:
            break
        if iteration == MAX_STEPS:
            raise ArithmeticError(
                f"the clustering did not converge in {MAX_STEPS} passes"
            )
        aggregates = _aggregate_by_label(
            features_df,
            [
                (spaces[spec], spaces[spec].nearest(active_centres[spec]))
                for spec in active_centres
            ],
        )
        for spec, (group_stats, labels) in zip(
            list(active_centres), aggregates, strict=True
        ):
            centres = active_centres.pop(spec)
            cluster_stats = group_stats.pooled(labels, spec.clusters)
            models[spec] = _build_clustering(spaces[spec], centres, cluster_stats)
            if not has_converged(centres, cluster_stats):
                active_centres[spec] = update_centres(cluster_stats)
    return [models[spec] for spec in specs]


def _aggregate_by_label(
    features_df: DataFrame, labellings: Sequence[tuple[FeatureSpace, str]]
) -> list[tuple[GroupStats, np.ndarray]]:
    """Return group statistics and group labels for each (feature space, SQL label expression) pair.

    All pairs share one aggregation, padded to the widest space. Categorical features are counted separately, so the
    output does not grow with the number of level combinations. Empty input returns an empty list.
    """
    measure_aliases = [
        f"m{index}"
        for index in range(max(len(space.measure_inputs) for space, _ in labellings))
    ]

    def build_structs(item: int, space: FeatureSpace) -> Iterator[str]:
        inputs_by_alias = dict(zip(measure_aliases, space.measure_inputs))
        for category_id, level in enumerate(space.level_inputs or ["0"]):
            key_fields = [
                f"{item} AS item",
                f"{category_id} AS part",
                f"_label_{item} AS label",
                f"{level} AS level",
            ]
            yield f"struct({', '.join([*key_fields, *(f'{inputs_by_alias.get(name, 0)} AS {name}' for name in measure_aliases)])})"

    labelled_df = with_expressions(
        features_df,
        {f"_label_{item}": label for item, (_, label) in enumerate(labellings)},
    )
    struct_array = array_of(
        struct
        for item, (space, _) in enumerate(labellings)
        for struct in build_structs(item, space)
    )
    group_keys = ["item", "part", "label", "level"]
    agg_exprs = [
        expr(f"{stat}({name}) AS {stat}_{name}")
        for stat in ("avg", "var_pop")
        for name in measure_aliases
    ]
    stats_df = (
        labelled_df.selectExpr(f"inline({struct_array})")
        .groupBy(*group_keys)
        .agg(expr("count(*) AS weight"), *agg_exprs)
    )
    stats_by_item = (
        stats_df.toArrow().to_pandas().sort_values(group_keys).groupby("item")
    )
    return [_to_group_stats(rows, labellings[item][0]) for item, rows in stats_by_item]


def _to_group_stats(
    rows: pd.DataFrame, space: FeatureSpace
) -> tuple[GroupStats, np.ndarray]:
    labels, group_ids = np.unique(rows["label"], return_inverse=True)
    sizes, category_ids, levels = (
        rows[name].to_numpy() for name in ("weight", "part", "level")
    )
    is_first_category = category_ids == 0
    num_measures = len(space.measure_inputs)
    weights = np.bincount(group_ids[is_first_category], sizes[is_first_category])[
        :, None
    ]

    def sum_by_group(values: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(labels), num_measures))
        np.add.at(
            sums,
            group_ids[is_first_category],
            (sizes[:, None] * values)[is_first_category],
        )
        return sums

    averages, variances = (
        rows.filter(like=prefix).to_numpy(float)[:, :num_measures]
        for prefix in ("avg_", "var_pop_")
    )
    means = [sum_by_group(averages) / weights]
    scatter = [sum_by_group(variances + (averages - means[0][group_ids]) ** 2)]
    for category_id, num_levels in enumerate(space.level_counts):
        counts = np.zeros((len(labels), num_levels + 1))
        in_category = category_ids == category_id
        counts[group_ids[in_category], levels[in_category]] = sizes[in_category]
        means.append(counts[:, 1:] / weights)
        scatter.append(counts[:, 1:] * (1 - means[-1]))
    return GroupStats(weights[:, 0], np.hstack(means), np.hstack(scatter)), labels


def _build_clustering(
    space: FeatureSpace, centres: np.ndarray, cluster_stats: GroupStats
) -> Clustering:
    """Build a model from the centres used in the latest assignment step, so that its statistics are exact."""
    order = sorted(
        np.flatnonzero(cluster_stats.weights),
        key=lambda i: cluster_stats.means[i].round(STABLE_DECIMALS).tolist(),
    )
    sizes = cluster_stats.weights[order].astype(int).tolist()
    total_ss = cluster_stats.total_spread()
    return Clustering(
        space,
        centres[order].tolist(),
        sizes,
        min(cluster_stats.spread(), total_ss),
        total_ss,
    )
