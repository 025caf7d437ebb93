"""Parquet directories bucketed and sorted by a key, so that joins on that key never shuffle them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from parcelwise.functions.expressions import quoted


@dataclass(frozen=True)
class Bucketing:
    """A bucketing spec with one sorted file per hash bucket of ``key``."""

    key: str
    buckets: int

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by the key into one partition per bucket."""
        return df.repartition(self.buckets, quoted(self.key))

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new directory. Repartition with ``align`` first to get a single file per bucket."""
        with _temporary_table_name(df.sparkSession) as table:
            writer = (
                df.write.format("parquet")
                .bucketBy(self.buckets, self.key)
                .sortBy(self.key)
            )
            writer.option("path", path).saveAsTable(table)

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read data that ``write`` stored with the same bucketing spec.

        To aggregate several directories, match them with a single glob. On a union of bucketed scans, Spark 4.1 may
        drop both the shuffle and the bucketing, leaving equal keys in different partitions.
        """
        key = quoted(self.key)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(spark) as table:
            bucket_clause = (
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS"
            )
            spark.sql(
                f"CREATE TABLE {table} ({schema}) USING parquet {bucket_clause} LOCATION '{location}'"
            )
            return spark.table(table)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    # Spark reads bucketing metadata only from its catalog. The table is external, so dropping it keeps the files.
    table = f"parcelwise_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
