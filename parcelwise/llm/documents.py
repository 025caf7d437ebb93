"""Helpers for passing document rows through an operator while preserving extra columns and handling duplicate ids."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from parcelwise.functions.expressions import as_column
from parcelwise.operators.layout import repartition_if_small

# The characters that separate words.
WHITESPACE = " \t\n\x0b\x0c\r"

_INPUT_PREFIX = "given_"


def document_key() -> Column:
    """Build a non-null join key from the hashes of ``doc_id`` and ``text``."""
    # Match the type read back from Parquet exactly, so joins need no cast and can reuse an earlier shuffle.
    return (
        struct(xxhash64("doc_id"), xxhash64("text"))
        .cast("struct<id: long, text: long>")
        .alias("key")
    )


def spread(docs: DataFrame) -> DataFrame:
    """Repartition a small single-file corpus so that it uses all cores."""
    return repartition_if_small(docs, "doc_id") if len(docs.inputFiles()) == 1 else docs


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``key``, ``doc_id`` and ``text``, replacing null text with an empty string."""
    return spread(docs).select(
        document_key(), "doc_id", coalesce("text", lit("")).alias("text")
    )


def prefix_input_columns(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Prefix all column names with ``given_`` to avoid collisions with intermediate columns, and append ``columns``."""
    return df.select(
        *(as_column(name).alias(_INPUT_PREFIX + name) for name in df.columns), *columns
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, *extra_keys: Column
) -> DataFrame:
    """Prefix the columns of ``docs`` and left-join ``results``, which must have at most one row per join key."""
    keyed_docs = prefix_input_columns(docs, document_key(), *extra_keys)
    return keyed_docs.join(results, keyed_docs.columns[len(docs.columns) :], "left")


def restore_input_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Undo ``prefix_input_columns`` and append ``result_columns``, which replace input columns of the same name."""
    result_names = {name.lower() for name in result_columns}
    input_names = (
        name.removeprefix(_INPUT_PREFIX)
        for name in df.columns
        if name.startswith(_INPUT_PREFIX)
    )
    return df.select(
        *(
            as_column(_INPUT_PREFIX + name).alias(name)
            for name in input_names
            if name.lower() not in result_names
        ),
        *result_columns,
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    # translate is many times slower than lower, which gives the same result for ASCII-only text.
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)
