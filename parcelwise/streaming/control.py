"""Helpers for creating streaming sources and starting queries."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from parcelwise.operators.layout import estimate_size_bytes
from parcelwise.session import overriding
from parcelwise.sources.files import Folder
from parcelwise.sources.tables import (
    SourceError,
    conform_to_schema,
    read_table,
    compute_source_fingerprint,
    table_path,
)
from parcelwise.sources.versions import VersionedTable

BACKFILL_BATCHES = 3
MAX_BATCH_BYTES = 2**32

_STAGED_FILE_BYTES = 4 * 2**20


def read_file_stream(
    spark: SparkSession,
    path: str,
    template_df: DataFrame,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from ``path`` with the schema of ``template_df``. Each batch has at least one file."""
    # By default, Spark skips files more than a week older than the newest file it has seen.
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
    return (
        spark.readStream.schema(template_df.schema)
        .options(**options)
        .parquet(str(path))
    )


def stream_table(
    spark: SparkSession,
    source_dir: str,
    table: str,
    staging: VersionedTable,
    num_batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream a source table, backfilling its existing rows in about ``num_batches`` batches of bounded size.

    A directory is streamed in place, so new files are also picked up. A single-file table cannot receive new
    files. It is repartitioned into ``staging``, and a restart fails if the source file has changed since.
    """
    source_df = read_table(spark, source_dir, table)
    path = table_path(source_dir, table)
    if staging.origin() or Folder(spark, path).is_file():
        path = _stage_stream_files(
            source_df,
            compute_source_fingerprint(spark, source_dir, [table]),
            staging,
            num_batches,
        )
    static_df = spark.read.parquet(path)
    # Add 10% headroom so that small differences in file size do not cause an extra batch.
    batch_bytes = math.ceil(1.1 * estimate_size_bytes(static_df) / num_batches)
    return conform_to_schema(
        read_file_stream(spark, path, static_df, min(batch_bytes, MAX_BATCH_BYTES)),
        table,
    )


def _stage_stream_files(
    df: DataFrame, fingerprint: str, staging: VersionedTable, num_batches: int
) -> str:
    if staging.origin() is None:
        staging.write(
            df.repartition(
                num_batches
                * math.ceil(estimate_size_bytes(df) / num_batches / _STAGED_FILE_BYTES)
            )
        )
        staging.record_origin(fingerprint)
    if staging.origin() != fingerprint:
        raise SourceError(
            f"the source file has changed since it was copied to {staging.folder.path}; "
            "start with a new output folder, and deliver later rows as further files of a source folder"
        )
    return staging.location()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query triggered every ``interval`` (such as ``"5 minutes"``), or with ``availableNow`` by default.

    A query copies the session config at startup, so ``settings`` override the session only while it starts.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with overriding(spark, settings or {}):
        return (
            writer.option("checkpointLocation", str(checkpoint_dir))
            .trigger(**trigger)
            .start()
        )
