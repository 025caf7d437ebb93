"""Relational database access over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession

from parcelwise.sources.workspace import is_local_mode

_ROWS_PER_ROUND_TRIP = "10000"

# IDs are taken modulo a prime before partitioning, to avoid skew when they all share a factor.
_PRIME = 1_009

# Derby reports a successful drop by raising an exception with this SQL state.
_CONNECTION_FAILURE_SQLSTATE = "08006"


@dataclass(frozen=True)
class Database:
    """A database's JDBC URL and credentials.

    Large results are read in parallel in about ``slices`` partitions. ``options`` are passed to Spark's JDBC source.
    """

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    slices: int = 4
    options: Mapping[str, str] = field(default_factory=dict)

    def read_query(
        self,
        spark: SparkSession,
        query: str,
        partition_column: str | None = None,
        row_id: str | None = None,
    ) -> DataFrame:
        """Read the result of ``query`` with the column types the database reports. Each row is read exactly once.

        With ``partition_column``, ranges of that integer column are read in parallel. If its values may be skewed,
        also pass a unique integer column as ``row_id``, which is used to split oversized partitions.
        """
        subquery = f"({query}) answer"
        if partition_column is None:
            return self._load(spark, subquery)
        key = self.quoted(spark, partition_column)
        predicates = _build_partition_predicates(
            key, *self._ask(spark, subquery, f"MIN({key})", f"MAX({key})"), self.slices
        )
        if row_id is not None:
            predicates = self._balanced(
                spark, subquery, predicates, self.quoted(spark, row_id)
            )
        return self._load(spark, subquery, predicates)

    def create_table(self, name: str, df: DataFrame) -> None:
        """Create a table from ``df``, using one connection per partition. Fails if the table already exists."""
        df.write.jdbc(self.url, name, "errorifexists", self._properties())

    def quoted(self, spark: SparkSession, identifier: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(identifier)

    def _balanced(
        self, spark: SparkSession, subquery: str, predicates: list[str], row_id: str
    ) -> list[str]:
        sizes = self._ask(
            spark,
            subquery,
            *(f"COUNT(CASE WHEN {predicate} THEN 1 END)" for predicate in predicates),
        )
        target_size = max(sum(sizes) / self.slices, 1)
        balanced_predicates = []
        for predicate, size in zip(predicates, sizes):
            num_splits = max(round(size / target_size), 1)
            split_expr = f"MOD(ABS(MOD({row_id}, {_PRIME})), {num_splits})"
            balanced_predicates += (
                [f"({predicate}) AND {split_expr} = {n}" for n in range(num_splits)]
                if num_splits > 1
                else [predicate]
            )
        return balanced_predicates

    def _ask(self, spark: SparkSession, subquery: str, *aggregates: str) -> Row:
        columns = ", ".join(
            f"{aggregate} AS figure{index}"
            for index, aggregate in enumerate(aggregates)
        )
        return self._load(spark, f"(SELECT {columns} FROM {subquery}) figures").first()

    def _load(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._properties()
        )

    def _properties(self) -> dict[str, str]:
        credentials = {
            name: value
            for name, value in (("user", self.user), ("password", self.password))
            if value is not None
        }
        return {
            "fetchsize": _ROWS_PER_ROUND_TRIP,
            "batchsize": _ROWS_PER_ROUND_TRIP,
            **self.options,
            **credentials,
        }


def _build_partition_predicates(
    column: str, low: int | None, high: int | None, num_partitions: int
) -> list[str]:
    """Build predicates for up to ``num_partitions`` equal-width ranges.

    The first and last ranges are open-ended, and the first also includes nulls.
    """
    if low == high or num_partitions < 2:
        return ["1 = 1"]
    boundaries = sorted(
        {
            low + (high - low) * step // num_partitions
            for step in range(1, num_partitions)
        }
    )
    inner_predicates = [
        f"{column} > {start} AND {column} <= {end}"
        for start, end in pairwise(boundaries)
    ]
    return [
        f"{column} <= {boundaries[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} > {boundaries[-1]}",
    ]


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create an in-memory Derby database, with no server or port, and drop it when the ``with`` block exits.

    The database is only visible within its own JVM, so Spark must run in local mode.
    """
    if not is_local_mode(spark):
        raise RuntimeError(
            "executors cannot reach an embedded database; pass a Database that they can"
        )
    java = spark._jvm.java
    # Without this, Derby leaves a log file in the working directory.
    java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:parcelwise{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _CONNECTION_FAILURE_SQLSTATE:
                raise
