"""CSV files that round-trip losslessly: RFC 4180 quoting, UTF-8, and a header in every file.

CSV cannot distinguish kinds of missing value, so null, NaN and empty strings are all written as an empty field
and read as null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelwise.functions.expressions import quoted
from parcelwise.operators.columns import nan_to_null
from parcelwise.operators.layout import repartition_if_small
from parcelwise.sources.csv_lines import cast_to_inferred_types
from parcelwise.sources.versions import FileFormat, VersionedTable
from parcelwise.sources.workspace import Workspace

# Spark's defaults escape quotes with a backslash, drop NUL characters in quoted fields and trim whitespace on write.
_DIALECT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {**_DIALECT_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}
_CORRUPT_RECORD_COLUMN = "damaged_record"

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
MAX_ROWS_PER_FILE = 500_000

CSV = FileFormat(
    "csv",
    write_options={
        **_DIALECT_OPTIONS,
        "lineSep": "\n",
        "maxRecordsPerFile": str(MAX_ROWS_PER_FILE),
    },
    read_options={**_READ_OPTIONS, "lineSep": "\n"},
)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV under ``path`` and return a DataFrame that reads the exported files.

    The previous export stays readable until the new one is complete, and is then removed from the directory; see
    ``Versions.keep_only_latest``. Other files in the directory are left untouched.
    """
    table = VersionedTable(df.sparkSession, path, CSV)
    exported_df = table.write(nan_to_null(repartition_if_small(df)))
    table.keep_only_latest()
    return exported_df


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest export under ``path`` with the schema it was written with."""
    return VersionedTable(spark, path, CSV).read()


def get_or_create_csv_cache(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the export under ``path``, first creating it with ``compute`` if no complete export exists.

    The cache is never refreshed automatically. Call ``export_csv`` on the same path to replace it.
    """
    return VersionedTable(spark, path, CSV).read_or_write(
        lambda: nan_to_null(compute())
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    drop_row_index: bool = False,
) -> DataFrame:
    """Read external CSV files with headers, matching fields by position and failing on malformed records.

    With ``drop_row_index``, the schema's first column is treated as a row index and dropped.
    """
    df = spark.read.options(**_READ_OPTIONS).schema(schema).csv(str(path))
    return df.drop(df.columns[0]) if drop_row_index else df


def infer_csv(
    spark: SparkSession, path: str, drop_row_index: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Infer the schema of CSV files that share a header; return the valid records and the raw malformed ones.

    Each column gets the narrowest type that fits its values across all files. Records with too few or too many
    fields are malformed and excluded from type inference. The files are parsed once.
    """
    columns = spark.read.options(**_READ_OPTIONS).csv(str(path)).columns
    string_schema = ", ".join(
        f"{quoted(name)} string" for name in [*columns, _CORRUPT_RECORD_COLUMN]
    )
    permissive_options = {
        **_READ_OPTIONS,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    raw_df = Workspace(spark).write(
        "fields",
        spark.read.options(**permissive_options).schema(string_schema).csv(str(path)),
    )
    valid_df = raw_df.where(f"{_CORRUPT_RECORD_COLUMN} IS NULL").drop(
        _CORRUPT_RECORD_COLUMN, *(columns[:1] if drop_row_index else [])
    )
    return (
        cast_to_inferred_types(valid_df),
        raw_df.select(_CORRUPT_RECORD_COLUMN).dropna(),
    )
