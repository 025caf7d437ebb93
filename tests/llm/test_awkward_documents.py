"""Edge-case contract tests for all operators that annotate documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from parcelwise.llm.decontamination import find_contamination
from parcelwise.llm.jaccard_join import similarity_components
from parcelwise.llm.language_id import LanguageModel
from parcelwise.llm.line_dedup import remove_frequent_lines
from parcelwise.llm.quality_classifier import QualityModel
from parcelwise.llm.quality_rules import QualityRules
from parcelwise.llm.suffix_dedup import remove_repeated_substrings
from parcelwise.sources import scratch
from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, random_text

INTERNAL_COLUMN_NAMES = (
    "key",
    "given_text",
    "group",
    "found",
    "node",
    "hash",
    "batch",
    "best",
    "label",
    "lines",
    "a.`b",
)

# Each entry is (operator, one of its output columns, that column's expected value for null text).
OPERATORS = {
    "similarity": (similarity_components, "n_shingles", 0),
    "language": (
        lambda docs: LanguageModel.fit(docs).transform(docs),
        "lang_pred",
        "und",
    ),
    "contamination": (
        lambda docs: find_contamination(docs, docs.selectExpr("1 AS item_id", "text")),
        "n_items",
        0,
    ),
    "rules": (QualityRules().judge, "kept", False),
    "lines": (remove_frequent_lines, "n_lines", 1),
    "classifier": (
        lambda docs: QualityModel.fit(
            docs, docs.selectExpr("doc_id", "1 AS label")
        ).transform(docs),
        "attention",
        [1],
    ),
    "substrings": (remove_repeated_substrings, "kept", b""),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_all_rows_with_broadcast_disabled(
    spark, name, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", -1)
    operator, output_column, expected_for_null = OPERATORS[name]
    duplicate_text = random_text(random.Random(1), 100)
    long_text = random_text(random.Random(2), 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        duplicate_text,
        duplicate_text,
        duplicate_text,
        long_text,
        None,
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None, 50, None]
    labels = ["en", "fr", None, None] * 4
    colliding_columns = {
        column: lit("mine")
        for column in (*INTERNAL_COLUMN_NAMES, output_column.upper())
    }
    result_df = operator(
        make_documents(spark, texts, ids, labels, labels[::-1]).withColumns(
            colliding_columns
        )
    )

    assert output_column.upper() not in result_df.columns
    result_rows = result_df.collect()
    expected_counts = Counter(zip(ids, (text or "" for text in texts)))
    assert (
        Counter((row.doc_id, row.text or "") for row in result_rows) == expected_counts
    )
    assert all(
        row[column] == "mine" for row in result_rows for column in INTERNAL_COLUMN_NAMES
    )
    assert [row[output_column] for row in result_rows if not row.text] == [
        expected_for_null
    ] * 3
    first, *duplicates = (
        row[output_column] for row in result_rows if row.text == duplicate_text
    )
    assert duplicates == [pytest.approx(first)] * 2


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    operator, output_column, _ = OPERATORS[name]
    assert (
        rows(operator(make_documents(spark, [])).select("doc_id", output_column)) == []
    )
