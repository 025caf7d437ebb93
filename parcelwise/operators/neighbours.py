"""Impute missing values using an exact k-nearest-neighbour (KNN) join.

A *donor* is a row that has the value and a *recipient* is a row that is missing it. Like Spark's range partitioner,
the join uses a bounded sample to choose partition boundaries; the sample never affects the result.

1. Sampled donors partition the space into tiles with similar row counts, so dense regions get small tiles.
2. The distance to a recipient's ``k``-th nearest sampled donor bounds its search radius. The recipient is routed to
   every tile whose donor bounding box is within that radius, usually one or two, and each donor to its own tile.
3. Each tile finds the nearest donors for its recipients, and a window keeps each recipient's overall top ``k``.

Task input size is bounded. When a tile has many recipients, they are salted into sub-partitions (*lanes*), with the
donors replicated to each. If a table is so large that the sample yields oversized tiles, their donors are split into
*shards*, with the recipients replicated to each.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, inline, lit, struct

from parcelwise.functions.expressions import all_of, array_of, measured, number, quoted
from parcelwise.operators import kdtree
from parcelwise.operators.kdtree import KdTree, squared_norm
from parcelwise.operators.layout import repartition_if_small

# Pickle these modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(kdtree)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_ROWS = 8_192
MAX_SAMPLED_ROWS = 1_000_000
MAX_SHARD_ROWS = 1_000_000

_SAMPLES_PER_TILE = 32
_SEARCH_LEAF_SIZE = 24
_BATCHES_PER_CHUNK = 10


class _Tiling:
    """Spatial partitioning for one column, built from sampled donors. Call ``bound`` before routing rows."""

    def __init__(
        self,
        sample: pd.DataFrame,
        axes: list[str],
        bounding_box: tuple[np.ndarray, np.ndarray],
        k: int,
    ):
        self._axes, self._k = axes, k
        donor_coordinates = (
            sample.loc[sample["value"].notna(), axes].drop_duplicates().to_numpy()
        )
        self._tree = KdTree(donor_coordinates, max(_SAMPLES_PER_TILE, k), bounding_box)
        self._boxes: list[tuple[np.ndarray, np.ndarray]] = []
        self._lanes = np.ones(self._tree.leaf_count, int)

    def extents(self, rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """Yield the min and max corners of each tile's bounding box over the donors in ``rows``."""
        donors = rows.loc[rows["value"].notna(), ["item", *self._axes]]
        by_tile = donors.assign(
            tile=self._tree.leaf_of(donors[self._axes].to_numpy())
        ).groupby(["item", "tile"])
        yield pd.concat([by_tile.min(), by_tile.max()]).reset_index()

    def bound(self, corners: pd.DataFrame, sample: pd.DataFrame, shards: int) -> None:
        """Build the bounding box hierarchy from all donor ``extents`` and set lane counts from sampled recipients."""
        by_tile = corners.groupby("tile")[self._axes]
        tiles = range(self._tree.leaf_count)
        lows = by_tile.min().reindex(tiles, fill_value=np.inf).to_numpy()
        highs = by_tile.max().reindex(tiles, fill_value=-np.inf).to_numpy()
        while len(lows) > 1:
            self._boxes.insert(0, (lows, highs))
            lows = np.minimum(lows[::2], lows[1::2])
            highs = np.maximum(highs[::2], highs[1::2])
        _, candidate_tiles = self._visits(
            sample.loc[sample["value"].isna(), self._axes].to_numpy()
        )
        self._lanes += (
            np.bincount(candidate_tiles, minlength=len(tiles))
            * shards
            // _SAMPLES_PER_TILE
        )

    def _visits(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the bounding box hierarchy and return the (point, tile) index pairs within the search radius."""
        point_idx = np.arange(len(points))
        tile_idx = np.zeros(len(points), np.int64)
        squared_radii = (
            self._tree.nearest(points, self._k)[1][:, -1] if self._boxes else None
        )
        for lows, highs in self._boxes:
            point_idx = np.tile(point_idx, 2)
            tile_idx = np.concatenate([2 * tile_idx, 2 * tile_idx + 1])
            in_range = (
                squared_norm(
                    np.maximum(
                        lows[tile_idx] - points[point_idx],
                        points[point_idx] - highs[tile_idx],
                    ).clip(0)
                )
                <= squared_radii[point_idx]
            )
            point_idx = point_idx[in_range]
            tile_idx = tile_idx[in_range]
        return point_idx, tile_idx

    def route(self, rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """Add ``tile`` and ``lane``, replicating recipients to each candidate tile and donors to each lane of their tile."""
        recipients = rows[rows["value"].isna()]
        donors = rows[rows["value"].notna()]
        recipient_idx, tiles = self._visits(recipients[self._axes].to_numpy())
        hashed_ids = pd.util.hash_array(recipients["id"].to_numpy()).astype(np.int64)
        yield recipients.iloc[recipient_idx].assign(
            tile=tiles, lane=hashed_ids[recipient_idx] % self._lanes[tiles]
        )

        tiles = self._tree.leaf_of(donors[self._axes].to_numpy())
        lane_counts = self._lanes[tiles]
        donor_idx = np.repeat(np.arange(len(donors)), lane_counts)
        yield donors.iloc[donor_idx].assign(
            tile=tiles[donor_idx],
            lane=np.arange(len(donor_idx)) % lane_counts[donor_idx],
        )


def _apply_per_column(
    method: Callable[[_Tiling, pd.DataFrame], Iterator[pd.DataFrame]],
    tilings: dict[int, _Tiling],
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    for batch in map(pd.concat, batched(batches, _BATCHES_PER_CHUNK)):
        for column_idx, tiling in tilings.items():
            yield from method(tiling, batch[batch["item"] == column_idx])


def _collect_donor_extents(
    points_df: DataFrame, tilings: dict[int, _Tiling], axes: list[str]
) -> pd.DataFrame:
    """Collect the donor ``extents`` of the whole table, with two rows per column and tile."""
    schema = ", ".join(
        ["item int", "tile bigint", *(f"{axis} double" for axis in axes)]
    )
    by_tile = points_df.mapInPandas(
        partial(_apply_per_column, _Tiling.extents, tilings), schema
    ).groupBy("item", "tile")
    corners = array(
        *(
            struct(*(agg_func(axis).alias(axis) for axis in axes))
            for agg_func in (F.min, F.max)
        )
    )
    return (
        by_tile.agg(corners.alias("corners"))
        .select("item", "tile", inline("corners"))
        .toArrow()
        .to_pandas()
    )


def _find_neighbours_in_tile(
    rows: pd.DataFrame, axes: list[str], k: int
) -> pd.DataFrame:
    recipients = rows[rows["value"].isna()]
    donors = rows[rows["value"].notna()].sort_values("id")
    if recipients.empty or donors.empty:
        return pd.DataFrame()
    donors = donors.groupby(axes, sort=False).head(k)
    tree = KdTree(donors[axes].to_numpy(), max(_SEARCH_LEAF_SIZE, k))
    neighbour_idx, distances = tree.nearest(recipients[axes].to_numpy(), k)
    neighbours = donors.iloc[neighbour_idx.ravel()]
    pairs = recipients[["id", "item"]].iloc[
        np.repeat(np.arange(len(recipients)), neighbour_idx.shape[1])
    ]
    return pairs.assign(
        distance=distances.ravel(),
        donor=neighbours["id"].to_numpy(),
        value=neighbours["value"].to_numpy(),
    )


def _drop_redundant_donors(
    points_df: DataFrame, sample: pd.DataFrame, axes: list[str], k: int
) -> DataFrame:
    """Drop surplus donors with identical coordinates, which cause skew that tiling cannot resolve.

    A donor is never among the ``k`` nearest if ``k`` donors with smaller ids share its exact position.
    """
    location_keys = ["item", *axes]
    kth_donors = (
        sample.dropna(subset="value")
        .sort_values("id")
        .groupby(location_keys)
        .nth(k - 1)[["id", *location_keys]]
    )
    if kth_donors.empty:
        return points_df
    is_redundant = all_of(
        [
            *(f"p.{name} = c.{name}" for name in location_keys),
            "p.value IS NOT NULL",
            "p.id > c.id",
        ]
    )
    kth_donors_df = broadcast(points_df.sparkSession.createDataFrame(kth_donors))
    return points_df.alias("p").join(
        kth_donors_df.alias("c"), expr(is_redundant), "left_anti"
    )


def nearest_neighbour_fills(
    df: DataFrame,
    row_id: str,
    coordinates: Sequence[str],
    columns: Sequence[str],
    k: int = 5,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return one row per missing value, with ``row_id``, ``column_name``, ``filled_value`` and ``donor_count``.

    The imputed value is the mean of the ``k`` nearest donors by Euclidean distance over a few ``coordinates``, with
    no distance limit. Ties go to the smaller ``row_id``, which must be a unique integer. Rows with a missing
    coordinate and columns without donors fall back to the column mean, with a ``donor_count`` of 0.
    """
    axes = [f"x{index}" for index in range(len(coordinates))]
    has_coordinates = all_of(f"{axis} IS NOT NULL" for axis in axes)
    unpivoted_df = df.selectExpr(
        f"CAST({quoted(row_id)} AS bigint) AS id",
        *(f"{measured(name)} AS {axis}" for name, axis in zip(coordinates, axes)),
        f"posexplode({array_of(map(measured, columns))}) AS (item, value)",
    )
    stats_df = unpivoted_df.groupBy("item").agg(
        expr("avg(value) AS mean"),
        expr(f"count_if({has_coordinates}) AS located_rows"),
        expr(f"count_if({has_coordinates} AND value IS NOT NULL) AS donors"),
        expr(f"{array_of(f'min({axis})' for axis in axes)} AS lows"),
        expr(f"{array_of(f'max({axis})' for axis in axes)} AS highs"),
    )
    stats = {row.item: row for row in stats_df.collect()}
    bounding_boxes = {
        column_idx: (np.array(row.lows), np.array(row.highs))
        for column_idx, row in stats.items()
        if row.donors
    }
    is_searchable = (
        f"{has_coordinates} AND item IN ({', '.join(map(str, bounding_boxes)) or -1})"
    )

    means_sql = array_of(
        number(stats[column_idx].mean if stats else None)
        for column_idx in range(len(columns))
    )
    fills_df = unpivoted_df.where(
        f"value IS NULL AND NOT ({is_searchable})"
    ).selectExpr("id", "item", f"{means_sql}[item] AS filled_value", "0 AS donor_count")
    if bounding_boxes:
        sample_fraction = min(
            _SAMPLES_PER_TILE / tile_rows,
            MAX_SAMPLED_ROWS / (stats[0].located_rows * len(bounding_boxes)),
        )
        fills_df = _compute_knn_fills(
            unpivoted_df.where(is_searchable), axes, bounding_boxes, sample_fraction, k
        ).union(fills_df)
    column_name = lit(list(columns))[col("item")].alias("column_name")
    return fills_df.select(
        col("id").alias(row_id), column_name, "filled_value", "donor_count"
    )


def _compute_knn_fills(
    points_df: DataFrame,
    axes: list[str],
    bounding_boxes: dict,
    sample_fraction: float,
    k: int,
) -> DataFrame:
    sample = (
        points_df.where(f"pmod(xxhash64(id), {2**40}) < {int(sample_fraction * 2**40)}")
        .toArrow()
        .to_pandas()
    )
    shards = math.ceil(_SAMPLES_PER_TILE / sample_fraction / MAX_SHARD_ROWS)
    samples = {
        column_idx: sample[sample["item"] == column_idx]
        for column_idx in bounding_boxes
    }
    points_df = repartition_if_small(points_df, "id")
    tilings = {
        column_idx: _Tiling(samples[column_idx], axes, box, k)
        for column_idx, box in bounding_boxes.items()
    }
    for column_idx, corners in _collect_donor_extents(points_df, tilings, axes).groupby(
        "item"
    ):
        tilings[column_idx].bound(corners, samples[column_idx], shards)
    routed_df = _drop_redundant_donors(points_df, sample, axes, k).mapInPandas(
        partial(_apply_per_column, _Tiling.route, tilings),
        f"{points_df.schema.toDDL()}, tile bigint, lane bigint",
    )
    shard_ids_sql = (
        f"IF(value IS NULL, sequence(0, {shards - 1}), array(pmod(hash(id), {shards})))"
    )
    sharded_df = routed_df.selectExpr("*", f"explode({shard_ids_sql}) AS shard")
    candidates_df = sharded_df.groupBy("item", "tile", "lane", "shard").applyInPandas(
        lambda rows: _find_neighbours_in_tile(rows, axes, k),
        "id bigint, item int, distance double, donor bigint, value double",
    )
    ranked_df = candidates_df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY id, item ORDER BY distance, donor) AS place",
    )
    return (
        ranked_df.where(f"place <= {int(k)}")
        .groupBy("id", "item")
        .agg(
            expr("avg(value) AS filled_value"),
            expr("CAST(count(*) AS int) AS donor_count"),
        )
    )
