"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from parcelwise.plans.catalog import JOBS
from parcelwise.plans.statements import load_statement
from parcelwise.session import overriding
from parcelwise.sources.tables import COLUMN_TYPES


class JobResultCache:
    """Caches job results for one source directory. Each job runs once, in its own Spark session."""

    def __init__(self, spark, source_dir: str, settings: dict[str, str] | None = None):
        self._spark = spark
        self._source_dir = source_dir
        self._settings = settings or {}
        self._outcomes: dict[str, Future] = {}

    def run(self, job_names) -> JobResultCache:
        """Run jobs concurrently, since a single job on small tables leaves most cores idle."""
        with ThreadPoolExecutor(4) as pool:
            for job_name in job_names:
                if job_name not in self._outcomes:
                    self._outcomes[job_name] = pool.submit(self._run_one, job_name)
        return self

    def result(self, job_name: str) -> pa.Table:
        return self.run([job_name])._outcomes[job_name].result()

    def _run_one(self, job_name: str) -> pa.Table:
        session = self._spark.newSession()
        with overriding(session, self._settings):
            return JOBS[job_name](session, self._source_dir).toArrow()


def make_df(spark, **columns):
    """Create a DataFrame from lists or arrays. None becomes null and NaN is preserved."""
    return spark.createDataFrame(pa.table(columns))


def rows(df, *order_by):
    """Collect the rows as tuples, sorted by the given columns."""
    return [tuple(row) for row in (df.orderBy(*order_by) if order_by else df).collect()]


def to_pandas(df, *order_by) -> pd.DataFrame:
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pandas()


def run_named_statement(name: str, source_dir) -> pa.Table:
    """Run the named SQL statement in DuckDB against the tables in ``source_dir``."""
    connection = duckdb.connect()
    for table in COLUMN_TYPES:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{source_dir}/{table}.parquet'"
        )
    return pa.table(connection.sql(load_statement(name)))


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Doubles are compared with a relative tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(
            actual.schema, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        for name, value in expected_row.items():
            both_doubles = isinstance(value, float) and isinstance(
                actual_row[name], float
            )
            is_close = both_doubles and math.isclose(
                actual_row[name], value, rel_tol=tolerance, abs_tol=tolerance * 1e-3
            )
            assert (
                is_close or actual_row[name] == value
            ), f"{name} differs: {actual_row} is not {expected_row}"


def copy_sources(source_dir, target_dir: Path, **transforms) -> str:
    """Copy the source tables, applying the Arrow table transforms given by table name in ``transforms``."""
    target_dir.mkdir(parents=True, exist_ok=True)
    for name in COLUMN_TYPES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        table = transforms[name](table) if name in transforms else table
        if table is not None:
            pq.write_table(table, target_dir / f"{name}.parquet")
    return str(target_dir)


def physical_plan(df) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df) -> int:
    """Execute ``df`` and count the shuffle records written. Adaptive query execution must be disabled."""

    def count_in_subtree(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            count_in_subtree(children.apply(index)) for index in range(children.size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())
