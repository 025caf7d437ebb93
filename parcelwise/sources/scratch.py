"""Intermediate tables for long-running operations, written to shared storage to survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from parcelwise.operators.joins import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS
from parcelwise.session import overriding
from parcelwise.sources.files import Folder
from parcelwise.sources.workspace import Workspace

_WRITE_SETTINGS = {
    # Shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join keys across tasks, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_ROW_GROUP_BYTES = 16 * 2**20


@dataclass(frozen=True)
class StoredTable:
    """A materialized table with its row count and size in bytes."""

    rows: DataFrame
    count: int
    stored_bytes: int
    name: str

    @property
    def hashed(self) -> DataFrame:
        """The DataFrame hinted as the build side of a shuffle hash join, which avoids sorting the wide side."""
        return self.rows.hint("shuffle_hash")

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it fits the broadcast limits, otherwise ``hashed``.

        Intended for tables that are usually much smaller than their input.
        """
        can_broadcast = (
            self.count <= MAX_BROADCAST_ROWS
            and self.stored_bytes <= MAX_BROADCAST_BYTES
        )
        return broadcast(self.rows) if can_broadcast else self.hashed


class ScratchDirectory:
    """A new directory in shared storage. Tables written by ``store`` are deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = Folder(spark, Workspace(spark).root)
        self._temporary: set[str] = set()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        while self._temporary:
            self._folder.remove(self._temporary.pop())

    def keep(self, df: DataFrame, partition_by: Sequence[str] = ()) -> StoredTable:
        """Materialize ``df`` as a Parquet table that outlives the ``with`` block, so results can still read it."""
        name = uuid.uuid4().hex
        observation = Observation()
        path = f"{self._folder.path}/{name}"
        writer = df.observe(observation, F.count("*").alias("rows")).write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        with overriding(self._spark, _WRITE_SETTINGS):
            writer.parquet(path, partitionBy=list(partition_by) or None)
        stored_df = self._spark.read.schema(df.schema).parquet(path)
        return StoredTable(
            stored_df, observation.get["rows"], self._folder.stored_bytes(name), name
        )

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> StoredTable:
        """Materialize ``df`` like ``keep``, but delete the table when the ``with`` block exits."""
        table = self.keep(df, partition_by)
        self._temporary.add(table.name)
        return table

    def new_folder(self) -> str:
        """Return a path for a temporary directory that is deleted when the ``with`` block exits."""
        name = uuid.uuid4().hex
        self._temporary.add(name)
        return f"{self._folder.path}/{name}"

    def release(self, *tables: StoredTable) -> None:
        """Delete tables written by ``store`` without waiting for the ``with`` block to exit."""
        for table in tables:
            self._temporary.remove(table.name)
            self._folder.remove(table.name)
