"""Versioned outputs that are replaced atomically by writing each version to its own directory.

A version is committed only once its description file exists, and that file is written last. Partial writes
are therefore never read, readers see the previous version while the next one is written, and no existing
files have to be deleted.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelwise.functions.expressions import quoted
from parcelwise.sources.files import Folder

_VERSION_NAME_PATTERN = re.compile(r"v(\d+)-[0-9a-f]{8}")
_RETAINED_VERSIONS = 2
_ORIGIN_FILE = "_origin.txt"

# Randomly suffixed names of the versions created in this run. Only these versions are ever deleted.
_MADE_IN_THIS_RUN: set[str] = set()


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with the write and read options needed to round-trip data."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")


class Version(NamedTuple):
    """A version's number and directory name."""

    number: int
    name: str


class Versions:
    """Numbered versions under ``path``, each committed by writing its ``description_file``."""

    def __init__(self, spark: SparkSession, path: str, description_file: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._description_file = description_file
        self._published: list[str] = []

    def latest(self, before: int | None = None) -> Version | None:
        """Return the latest committed version, optionally among those numbered below ``before``."""
        candidates = (
            version
            for version in reversed(self._attempts())
            if before is None or version.number < before
        )
        return next(filter(self._is_finished, candidates), None)

    def newer_than(self, number: int) -> list[Version]:
        """Return the committed versions numbered above ``number``, oldest first."""
        return [
            version
            for version in self._attempts()
            if version.number > number and self._is_finished(version)
        ]

    def require_latest(self) -> str:
        """Return the directory name of the latest committed version, or raise ``FileNotFoundError``."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"{self.folder.path} holds no finished version")
        return latest.name

    def location(self) -> str:
        """Return the full path of the latest committed version, for tools that read the files directly."""
        return f"{self.folder.path}/{self.require_latest()}"

    def description(self, name: str) -> str:
        """Read the description file of the version in directory ``name``."""
        return self.folder.read_text(f"{name}/{self._description_file}")

    def origin(self) -> str | None:
        """Return the lineage of the latest committed version, or None if there is no version or lineage record."""
        latest = self.latest()
        has_origin = latest and self.folder.exists(f"{latest.name}/{_ORIGIN_FILE}")
        return (
            self.folder.read_text(f"{latest.name}/{_ORIGIN_FILE}")
            if has_origin
            else None
        )

    def record_origin(self, origin: str) -> None:
        """Record the lineage of the latest committed version."""
        self.folder.write_text(f"{self.require_latest()}/{_ORIGIN_FILE}", origin)

    def publish(
        self,
        description: str,
        write_fn: Callable[[str], None] | None = None,
        number: int | None = None,
    ) -> str:
        """Write a new version's files with ``write_fn``, commit it and return its directory name."""
        if number is None:
            number = 1 + max(
                (version.number for version in self._attempts()), default=0
            )
        name = f"v{number:06d}-{uuid.uuid4().hex[:8]}"
        _MADE_IN_THIS_RUN.add(name)
        if write_fn:
            write_fn(f"{self.folder.path}/{name}")
        self.folder.write_text(f"{name}/{self._description_file}", description)
        self._published.append(name)
        return name

    def discard_superseded(self, keep: int = _RETAINED_VERSIONS) -> None:
        """Delete the versions published by this instance, except for the latest ``keep``."""
        while len(self._published) > keep:
            self.folder.remove(self._published.pop(0))

    def keep_only_latest(self) -> None:
        """Remove older versions, committed or not, for tools that read every file in the directory.

        Versions from this run are deleted. Versions from earlier runs are archived in ``<path>.replaced``.
        """
        latest = self.latest()
        for version in self._attempts():
            if latest and version < latest:
                if version.name in _MADE_IN_THIS_RUN:
                    self.folder.remove(version.name)
                else:
                    self.folder.move(
                        version.name, Folder(self.spark, f"{self.folder.path}.replaced")
                    )

    def _attempts(self) -> list[Version]:
        matches = map(_VERSION_NAME_PATTERN.fullmatch, self.folder.names())
        return sorted(Version(int(match[1]), match[0]) for match in matches if match)

    def _is_finished(self, version: Version) -> bool:
        return self.folder.exists(f"{version.name}/{self._description_file}")


class VersionedTable(Versions):
    """A table that stores each version's schema as its description, so reads never need schema inference."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: FileFormat = PARQUET
    ):
        super().__init__(spark, path, "_schema.json")
        self._format = file_format

    def write(
        self, df: DataFrame, partition_by: Sequence[str] = (), number: int | None = None
    ) -> DataFrame:
        """Write ``df`` as a new version and return a DataFrame that reads it back."""
        writer = df.write.format(self._format.name).options(
            **self._format.write_options
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        return self._scan(
            [self.publish(df.schema.json(), writer.save, number)], df.schema
        )

    def read(self, *names: str) -> DataFrame:
        """Read the latest committed version, or the union of the named versions."""
        names = names or (self.require_latest(),)
        return self._scan(
            names, StructType.fromJson(json.loads(self.description(names[-1])))
        )

    def read_all(self) -> DataFrame:
        """Read the union of all committed versions, for tables that store each append as a version."""
        return self.read(*(version.name for version in self.newer_than(-1)))

    def read_or_write(
        self, compute: Callable[[], DataFrame], partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Use the table as a cache: ``compute`` is called only if no committed version exists."""
        latest = self.latest()
        return self.read(latest.name) if latest else self.write(compute(), partition_by)

    def _scan(self, names: Sequence[str], schema: StructType) -> DataFrame:
        reader = (
            self.spark.read.format(self._format.name)
            .options(**self._format.read_options)
            .schema(schema)
        )
        df = reader.load([f"{self.folder.path}/{name}" for name in names])
        # Restore the column order, since Spark moves partition columns to the end.
        return (
            df
            if df.columns == schema.names
            else df.selectExpr(*map(quoted, schema.names))
        )
