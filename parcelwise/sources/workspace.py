"""Storage for a job's outputs and intermediate tables."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from parcelwise.sources.versions import PARQUET, FileFormat, VersionedTable

_CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM rather than on a cluster."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    It may be unset only in local mode, which falls back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(_CHECKPOINT_SETTING, None) or checkpoint_dir
    if shared_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="parcelwise-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory for plans that read it repeatedly. Survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and return it with named aggregate metrics computed in the same pass."""
    observation = Observation()
    return materialize(df.observe(observation, *metrics)), observation.get


class Workspace:
    """A job's output directory: ``root`` if given, otherwise a new one under the shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(
            root or f"{get_shared_dir(spark).rstrip('/')}/parcelwise-{uuid.uuid4().hex}"
        ).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def table(self, name: str, file_format: FileFormat = PARQUET) -> VersionedTable:
        """Return a handle to the named table, which may not exist yet."""
        return VersionedTable(self.spark, self.path(name), file_format)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet under ``name`` and return a DataFrame that reads it back."""
        return self.table(name).write(df, partition_by)

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of the named table."""
        return self.table(name).read()
