"""Parsing and type inference for raw, possibly malformed CSV lines with one record per line.

Spark's ``from_csv`` is permissive: it accepts unclosed quotes and parses ``NaN``, ``1d`` or padded digits as numbers.
To detect malformed lines, this module validates each one against a strict regular expression.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from parcelwise.functions.expressions import all_of, array_of, as_column, quoted
from parcelwise.sources.workspace import materialize_with_metrics

_INTEGER_PATTERN = "[+-]?+[0-9]++"
_DECIMAL_PATTERN = "[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# Field regex for each type, narrowest type first. Any field may be quoted or empty.
_FIELD_PATTERNS = {
    "bigint": f'(?:{_INTEGER_PATTERN}|"(?:{_INTEGER_PATTERN})?+"|)',
    "double": f'(?:{_DECIMAL_PATTERN}|"(?:{_DECIMAL_PATTERN})?+"|)',
    "string": '(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)',
}
_TYPES = list(_FIELD_PATTERNS)


def filter_data_lines(
    lines: DataFrame, line_column: str, header_prefix: str
) -> DataFrame:
    """Filter out null, empty and header lines."""
    return lines.where(
        (as_column(line_column) != "")
        & ~as_column(line_column).startswith(header_prefix)
    )


def parse_records(
    lines: DataFrame, line_column: str, column_types: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Parse lines with the declared types; return the valid records and the unchanged malformed lines.

    A line is malformed if it has the wrong number of fields, a misplaced quote or an unparseable number.
    Supported types are ``bigint``, ``double`` and ``string``; empty fields become null.
    """
    line = quoted(line_column)
    types = list(column_types.values())
    bigint_fields = (
        f"{_fields(line)}[{i}]" for i, dtype in enumerate(types) if dtype == "bigint"
    )
    in_range = all_of(
        f"{field} = '' OR try_cast({field} AS bigint) IS NOT NULL"
        for field in bigint_fields
    )
    # Overflowing a bigint takes at least 19 digits, so other lines can skip the split and range check.
    is_valid = f"IF({_matches_schema_sql(line, types)}, {line} NOT RLIKE '[0-9]{{19}}' OR {in_range}, false)"

    cast_exprs = (
        f"try_cast(nullif(fields[{i}], '') AS {dtype}) AS {quoted(name)}"
        for i, (name, dtype) in enumerate(column_types.items())
    )
    valid_df = (
        lines.where(is_valid)
        .selectExpr(f"{_fields(line)} AS fields")
        .selectExpr(*cast_exprs)
    )
    return valid_df, lines.where(f"NOT {is_valid}")


def infer_types(
    lines: DataFrame, line_column: str, file_column: str, columns: Sequence[str]
) -> DataFrame:
    """Infer the narrowest type for each column, both per file and across all files.

    An integer column with an empty field is widened to ``double``, as it is by a reader without a schema.
    All correctly quoted lines with one field per column are used, without sampling; other lines are ignored.
    """
    fields = (
        lines.where(_matches_schema_sql(quoted(line_column), ["string"] * len(columns)))
        .selectExpr(
            quoted(file_column),
            f"posexplode({_fields(quoted(line_column))}) AS (item, written)",
        )
        .selectExpr(quoted(file_column), "item", "nullif(written, '') AS field")
    )
    file_stats, metrics = materialize_with_metrics(
        fields.groupBy(quoted(file_column), "item").agg(
            F.expr("count(*) AS record_count"),
            F.expr("count_if(field IS NULL) AS empty_count"),
            F.expr(f"max({_narrowest_type_index_sql('field')}) AS width"),
        ),
        F.expr(
            f"{array_of(f'max(IF(item = {i}, width, 0))' for i in range(len(columns)))} AS widths"
        ),
    )
    column_index = col("item")
    return file_stats.select(
        as_column(file_column),
        lit(list(columns))[column_index].alias("column_name"),
        "record_count",
        "empty_count",
        lit(_TYPES)[col("width")].alias("file_type"),
        lit([_TYPES[type_index or 0] for type_index in metrics["widths"]])[
            column_index
        ].alias("overall_type"),
    )


def cast_to_inferred_types(df: DataFrame) -> DataFrame:
    """Cast string columns to the types that ``infer_types`` would infer. Empty fields must already be null."""
    names = [quoted(name) for name in df.columns]
    type_indices = df.selectExpr(
        *(f"coalesce(max({_narrowest_type_index_sql(name)}), 2)" for name in names)
    ).first()
    return df.selectExpr(
        *(
            f"CAST({name} AS {_TYPES[index]}) AS {name}"
            for name, index in zip(names, type_indices)
        )
    )


def _narrowest_type_index_sql(field: str) -> str:
    """Build SQL for the index in ``_TYPES`` of the narrowest type that fits a field."""
    return (
        f"CASE WHEN {_full_match_sql(field, _INTEGER_PATTERN)} AND try_cast({field} AS bigint) IS NOT NULL THEN 0 "
        f"WHEN {field} IS NULL OR {_full_match_sql(field, _DECIMAL_PATTERN)} THEN 1 ELSE 2 END"
    )


def _full_match_sql(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'\A{pattern}\z'"


def _matches_schema_sql(line: str, types: Iterable[str]) -> str:
    return _full_match_sql(line, ",".join(_FIELD_PATTERNS[dtype] for dtype in types))


def _fields(line: str) -> str:
    """Build SQL that splits a correctly quoted line into an array of unquoted fields."""
    raw_fields = (
        f"regexp_extract_all(concat({line}, ','), r'({_FIELD_PATTERNS['string']}),')"
    )
    unquoted = """IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"""IF(contains({line}, '"'), transform({raw_fields}, field -> {unquoted}), split({line}, ','))"""
