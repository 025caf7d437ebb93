"""Source table schemas and readers that validate against them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from parcelwise.session import run_concurrently
from parcelwise.sources.files import Folder

PARCELS = "properties_2017"
SALES = "predictions_2017"
SCORES = "model_scores"
EXPORT_LINES = "export_lines"

# Maps each lookup table to its description column. The join key is the table name followed by "id".
LOOKUPS = {
    "airconditioningtype": "airconditioningdesc",
    "architecturalstyletype": "architecturalstyledesc",
    "buildingclasstype": "buildingclassdesc",
    "heatingorsystemtype": "heatingorsystemdesc",
    "propertylandusetype": "propertylandusedesc",
    "storytype": "storydesc",
    "typeconstructiontype": "typeconstructiondesc",
}

# Numeric measures in the parcels table. PARCEL_DOUBLES adds the location columns stored as doubles.
PARCEL_MEASURES = (
    "bathroomcnt",
    "bedroomcnt",
    "calculatedfinishedsquarefeet",
    "lotsizesquarefeet",
    "yearbuilt",
    "garagecarcnt",
    "poolcnt",
    "unitcnt",
    "taxvaluedollarcnt",
    "structuretaxvaluedollarcnt",
    "landtaxvaluedollarcnt",
    "taxamount",
    "lastsaleprice",
)
PARCEL_DOUBLES = (
    *PARCEL_MEASURES,
    "fips",
    "latitude",
    "longitude",
    "rawcensustractandblock",
)

# The score log's prediction columns, one per model.
LOGGED_MODELS = (
    "pca_predictions",
    "polynomial_degree_2",
    "linear_predictions",
    "lars_predictions",
    "glm_predictions",
)

COLUMN_TYPES: dict[str, dict[str, str]] = {
    PARCELS: {
        "parcelid": "bigint",
        **{f"{lookup}id": "bigint" for lookup in LOOKUPS},
        **dict.fromkeys(PARCEL_DOUBLES, "double"),
        "regionidzip": "bigint",
        "propertycountylandusecode": "string",
        "propertyzoningdesc": "string",
    },
    SALES: {
        "transactionid": "bigint",
        "parcelid": "bigint",
        "logerror": "double",
        "transactiondate": "string",
    },
    SCORES: {
        "score_id": "bigint",
        "split_name": "string",
        **dict.fromkeys(
            ("logerror_actual", "baseline_mean_predictions", *LOGGED_MODELS), "double"
        ),
    },
    EXPORT_LINES: {"line_id": "bigint", "file_name": "string", "line_text": "string"},
    **{
        lookup: {f"{lookup}id": "bigint", description: "string"}
        for lookup, description in LOOKUPS.items()
    },
}


class SourceError(ValueError):
    """Raised when a source table or one of its columns is missing."""


def conform_to_schema(
    df: DataFrame, table: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Select ``columns`` (default: all declared columns) and cast them to their declared types."""
    column_types = COLUMN_TYPES[table]
    required_columns = list(column_types if columns is None else columns)
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise SourceError(
            f"source table {table} lacks the columns {', '.join(missing)}"
        )
    if df.dtypes == [(name, column_types[name]) for name in required_columns]:
        return df
    return df.selectExpr(
        *(
            f"CAST({name} AS {column_types[name]}) AS {name}"
            for name in required_columns
        )
    )


def table_path(source_dir: str, table: str) -> str:
    """Return the path of a source table's Parquet file or directory."""
    return f"{str(source_dir).rstrip('/')}/{table}.parquet"


def read_table(
    spark: SparkSession,
    source_dir: str,
    table: str,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Read a source table and conform it to its declared schema."""
    path = table_path(source_dir, table)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        raise SourceError(f"source table {table} cannot be read from {path}") from error
    return conform_to_schema(df, table, columns)


def compute_source_fingerprint(
    spark: SparkSession, source_dir: str, tables: Iterable[str]
) -> str | None:
    """Return a fingerprint of the tables' files, or None if a table is missing.

    The fingerprint changes when a file is added, removed or rewritten.
    """
    paths = [table_path(source_dir, table) for table in tables]
    if not all(Folder(spark, path).exists() for path in paths):
        return None
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(paths)
        .coalesce(1)
    )
    count, digest = files.selectExpr(
        "count(*)", "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return f"{count} files, {digest}"


def read_tables(
    spark: SparkSession,
    source_dir: str,
    columns_by_table: Mapping[str, Iterable[str] | None],
) -> list[DataFrame]:
    """Call ``read_table`` for several tables, listing files and validating schemas concurrently."""
    read_tasks = [
        partial(read_table, spark, source_dir, table, columns)
        for table, columns in columns_by_table.items()
    ]
    return run_concurrently(spark, read_tasks)
