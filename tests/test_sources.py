"""Tests for source tables, persisted results, and CSV and JDBC I/O."""

from __future__ import annotations

import csv
import io
import random
from dataclasses import replace
from datetime import date
from math import nan
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import assert_true, col, spark_partition_id

from parcelwise.operators.binning import Bands
from parcelwise.operators.scaling import Scaler
from parcelwise.plans import acquisition
from parcelwise.sources import versions, workspace
from parcelwise.sources.buckets import Bucketing
from parcelwise.sources.csv_files import (
    export_csv,
    infer_csv,
    read_csv,
    read_export,
    get_or_create_csv_cache,
)
from parcelwise.sources.csv_lines import parse_records
from parcelwise.sources.jdbc import Database, embedded_database
from parcelwise.sources.scratch import ScratchDirectory
from parcelwise.sources.tables import SourceError
from parcelwise.sources.versions import VersionedTable
from parcelwise.study.extract import Sources
from tests.helpers import assert_same_table, copy_sources, make_df, physical_plan, rows


def read_csv_ids(directory: Path, column: str) -> list[int]:
    files = (
        io.StringIO(path.read_bytes().decode(), newline="")
        for path in directory.rglob("*.csv")
    )
    return [int(record[column]) for file in files for record in csv.DictReader(file)]


def make_edge_case_texts(count: int, alphabet: str) -> list[str]:
    """Generate synthetic strings that exercise CSV parsing edge cases."""
    rng = random.Random(8)
    return [
        "NULL",
        "007",
        *("".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(count)),
    ]


def inject_failure(df):
    return df.where(assert_true(col("id") < 0, "stopped on purpose").isNull())


def test_source_error_names_missing_table_or_column(spark, tiny_dir, tmp_path):
    with pytest.raises(SourceError, match="storytype cannot be read"):
        Sources.read(
            spark, copy_sources(tiny_dir, tmp_path / "a", storytype=lambda table: None)
        )
    with pytest.raises(SourceError, match="properties_2017 lacks the columns fips"):
        Sources.read(
            spark,
            copy_sources(
                tiny_dir,
                tmp_path / "b",
                properties_2017=lambda table: table.drop(["fips"]),
            ),
        )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(3))
    with pytest.raises(Exception, match="stopped on purpose"):
        table.write(inject_failure(spark.range(9)))
    assert table.read().count() == 3
    assert table.write(spark.range(5)).count() == table.read().count() == 5


def test_writer_removes_only_its_own_superseded_versions(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not part of the table")
    other_writer_df = VersionedTable(spark, tmp_path).write(spark.range(1))
    table = VersionedTable(spark, tmp_path)
    for count in (2, 3, 4):
        table.write(spark.range(count))
    table.discard_superseded()
    assert sorted(path.name[:7] for path in tmp_path.iterdir()) == [
        "notes.t",
        "v000001",
        "v000003",
        "v000004",
    ]
    assert other_writer_df.count() == 1


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    VersionedTable(spark, tmp_path).write(
        make_df(spark, part=["a"], value=[1]).limit(0), ["part"]
    )
    assert VersionedTable(spark, tmp_path).read().dtypes == [
        ("part", "string"),
        ("value", "bigint"),
    ]


def test_saved_model_round_trips_and_rejects_wrong_type(spark, tmp_path):
    scaler = Scaler(
        {"größe": 1 / 3, "void": None}, {"größe": 1e-300, "void": None}
    ).save(spark, tmp_path)
    assert Scaler.load(spark, tmp_path) == scaler
    with pytest.raises(ValueError, match="expected a saved Bands"):
        Bands.load(spark, tmp_path)


def test_workspace_defaults_to_shared_directory(spark):
    assert workspace.Workspace(spark).root.startswith(workspace.get_shared_dir(spark))


def test_materialized_table_does_not_depend_on_source_or_executor_cache(
    spark, tmp_path
):
    spark.range(100).write.parquet(str(tmp_path / "source"))
    materialized_df = workspace.materialize(
        spark.read.parquet(str(tmp_path / "source")).repartition(3)
    )
    for part_file in tmp_path.glob("source/*.parquet"):
        part_file.write_bytes(b"")
    spark.catalog.clearCache()
    assert materialized_df.groupBy().sum().first()[0] == 4950
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_materialize_on_cluster_requires_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(workspace, "_CHECKPOINT_SETTING", "spark.checkpoint.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.materialize(spark.range(1))


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        *make_edge_case_texts(3000, 'a ,"\\\t\n\r\0\ufeff\u2028#é区'),
        "long " * 50_000,
    ]
    amounts = [(-1.7) ** (index % 1200 - 600) for index in range(len(texts))]
    dates = [date(2017, 1, 2)] * len(texts)
    df = make_df(
        spark, first=texts, id=range(len(texts)), amount=amounts, day=dates, last=texts
    )
    assert rows(export_csv(df, tmp_path), "id") == rows(df, "id")


def test_export_writes_standard_csv(spark, tmp_path):
    df = make_df(
        spark, id=[1, 2, 3], text=[' a,"b"\n', "", None], amount=[0.1, nan, None]
    ).coalesce(1)
    assert rows(export_csv(df, tmp_path)) == [
        (1, ' a,"b"\n', 0.1),
        (2, None, None),
        (3, None, None),
    ]
    (csv_path,) = tmp_path.glob("*/*.csv")
    assert csv_path.read_text() == 'id,text,amount\n1," a,""b""\n",0.1\n2,,\n3,,\n'


def test_export_replaces_previous_only_on_success_and_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    export_csv(spark.range(3), tmp_path)
    with pytest.raises(Exception, match="stopped on purpose"):
        export_csv(
            spark.range(9).selectExpr(
                "IF(id = 8, raise_error('stopped on purpose'), id) AS id"
            ),
            tmp_path,
        )
    assert read_export(spark, tmp_path).count() == 3
    export_csv(spark.range(5, 7), tmp_path)
    assert sorted(read_csv_ids(tmp_path, "id")) == [5, 6]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_export_from_previous_run_is_archived(spark, tmp_path, monkeypatch):
    export_csv(spark.range(2), tmp_path / "export")
    monkeypatch.setattr(versions, "_MADE_IN_THIS_RUN", set())
    export_csv(spark.range(5, 7), tmp_path / "export")
    assert sorted(read_csv_ids(tmp_path / "export", "id")) == [5, 6]
    assert sorted(read_csv_ids(tmp_path / "export.replaced", "id")) == [0, 1]


def test_infer_csv_infers_schema_and_separates_malformed_records(spark, tmp_path):
    # Two records are intentionally malformed: one has too few fields and one has too many.
    (tmp_path / "a.csv").write_text(
        ',id,area,rooms,note\n0,1,12,3,"two\nlines, ""quoted"""\n1,oops\n'
    )
    (tmp_path / "b.csv").write_text(
        ",id,area,rooms,note\n0,2,1.5e2,,007\n1,x,x,x,x,x\n"
    )
    parsed_df, malformed_df = infer_csv(spark, tmp_path, drop_row_index=True)
    assert parsed_df.dtypes == [
        ("id", "bigint"),
        ("area", "double"),
        ("rooms", "double"),
        ("note", "string"),
    ]
    assert rows(parsed_df, "id") == [
        (1, 12.0, 3.0, 'two\nlines, "quoted"'),
        (2, 150.0, None, "007"),
    ]
    assert sorted(text.strip() for (text,) in rows(malformed_df)) == [
        "1,oops",
        "1,x,x,x,x,x",
    ]


def test_scratch_directory_deletes_temporary_data_and_preserves_retained_data(spark):
    with ScratchDirectory(spark) as scratch:
        temporary = scratch.store(spark.range(10))
        retained = scratch.keep(temporary.rows.where("id < 4"))
    (retained_dir,) = {
        Path(urlparse(file).path).parent for file in retained.rows.inputFiles()
    }
    assert (temporary.count, retained.count, retained.rows.count()) == (10, 4, 4)
    assert list(retained_dir.parent.iterdir()) == [retained_dir]


def test_bucketed_tables_join_without_shuffle(spark, tmp_path, without_broadcasts):
    bucketing = Bucketing("id", 3)
    paths = [str(tmp_path / name) for name in ("it's one", "other")]
    for path, df in zip(paths, (spark.range(60), spark.range(50, 99))):
        bucketing.write(bucketing.align(df), path)
    joined_df = bucketing.read(spark, paths[0], "id long").join(
        bucketing.read(spark, paths[1], "id long"), "id"
    )
    assert "Exchange" not in physical_plan(joined_df) and joined_df.count() == 10
    assert not spark.catalog.listTables(pattern="parcelwise_*")


def test_read_csv_drops_leading_row_index(spark, tmp_path):
    (tmp_path / "homes.csv").write_bytes(b",code,area\r\n0,0100,12.5\r\n1,,\r\n")
    homes_df = read_csv(
        spark,
        tmp_path,
        "row_index bigint, code string, area double",
        drop_row_index=True,
    )
    assert rows(homes_df) == [("0100", 12.5), (None, None)]


def test_cache_hit_does_not_read_sources(spark, tiny_dir, tmp_path):
    expected = acquisition.cached_extract(spark, tiny_dir, tmp_path).toArrow()
    assert_same_table(
        acquisition.cached_extract(spark, tmp_path / "vanished", tmp_path).toArrow(),
        expected,
        tolerance=0,
    )


def test_partially_written_cache_is_rebuilt(spark, tmp_path):
    incomplete_dir = Path(tmp_path, "v000001-0123abcd")
    incomplete_dir.mkdir()
    (incomplete_dir / "part-00000.csv").write_text("id\n99\n")
    assert rows(
        get_or_create_csv_cache(spark, tmp_path, lambda: spark.range(2)), "id"
    ) == [(0,), (1,)]
    assert rows(
        get_or_create_csv_cache(spark, tmp_path, lambda: spark.range(7)), "id"
    ) == [(0,), (1,)]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_parse_records_round_trips_csv_writer_output(spark, quoting):
    records = [
        (text, index, text[::-1])
        for index, text in enumerate(
            make_edge_case_texts(3000, 'a ,"\\\t\0\ufeff\uffff#é')
        )
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines_df = make_df(spark, line=buffer.getvalue().splitlines())
    parsed_df, malformed_df = parse_records(
        lines_df, "line", {"first": "string", "id": "bigint", "last": "string"}
    )
    assert (rows(parsed_df, "id"), rows(malformed_df)) == (records, [])


def test_jdbc_query_result_is_independent_of_partition_count(spark):
    df = make_df(
        spark,
        id=[1, 2, 3, 4, 5],
        key=[None, -(2**62), 0, 0, 2**62],
        text=["", None, " a ", "é", "x" * 40_000],
    )
    with embedded_database(spark) as database:
        database.create_table("items", df)
        for num_partitions in (1, 3, 16):
            result_df = replace(database, slices=num_partitions).read_query(
                spark, "SELECT * FROM items", "key"
            )
            assert (result_df.rdd.getNumPartitions(), rows(result_df, "id")) == (
                num_partitions,
                rows(df, "id"),
            )
        assert rows(
            database.read_query(spark, 'SELECT * FROM items WHERE "key" IS NULL', "key")
        ) == [(1, None, "")]


def test_jdbc_read_splits_skewed_key_across_partitions(spark):
    df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 7, id) AS key")
    with embedded_database(spark) as database:
        database.create_table("items", df)
        result_df = replace(database, slices=10).read_query(
            spark, "SELECT * FROM items", "key", row_id="id"
        )
        assert rows(result_df, "id") == rows(df)
        assert (
            max(
                size
                for _, size in rows(result_df.groupBy(spark_partition_id()).count())
            )
            < 450
        )


def test_database_repr_hides_password():
    # These are dummy credentials for this test.
    assert "swordfish" not in repr(
        Database("jdbc:mysql://example.invalid/homes", "analyst", "swordfish")
    )
