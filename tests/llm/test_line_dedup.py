from __future__ import annotations

import random
from collections import Counter

import pytest

from parcelwise.llm import jobs, statements
from parcelwise.llm.line_dedup import LineIndex, remove_frequent_lines
from tests.helpers import assert_same_table, physical_plan, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    random_text,
    run_statement,
)


def brute_force_line_dedup(texts, min_documents):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    lines_by_doc = [(text or "").split("\n") for text in texts]
    doc_freq = Counter(
        key for lines in lines_by_doc for key in set(map(normalize, lines)) if key
    )
    retained_by_doc = [
        [line for line in lines if doc_freq[normalize(line)] < min_documents]
        for lines in lines_by_doc
    ]
    return [
        ("\n".join(retained), len(lines), len(lines) - len(retained))
        for lines, retained in zip(lines_by_doc, retained_by_doc)
    ]


def make_multiline_texts():
    rng = random.Random(1)
    lines = [random_text(rng, 3) for _ in range(60)] + [
        "Menu",
        " menu\r",
        "\x0bMENU",
        "\u00a0menu",
        "Été",
        "été",
        "",
        " ",
    ]
    return (
        ["\n".join(rng.choices(lines, k=rng.randrange(8))) for _ in range(50)]
        + EDGE_CASE_TEXTS
        + ["again\n" * 5000]
    )


def collect_dedup_results(df):
    return [
        row[1:]
        for row in rows(df.select("doc_id", "text", "n_lines", "n_dropped"), "doc_id")
    ]


@pytest.mark.parametrize("batches", [1, 4])
def test_retained_lines_match_brute_force_for_any_batch_count(spark, batches):
    texts = make_multiline_texts()
    assert collect_dedup_results(
        remove_frequent_lines(make_documents(spark, texts), 3, batches)
    ) == brute_force_line_dedup(texts, 3)


def test_duplicate_rows_count_once(spark):
    docs = make_documents(
        spark, ["a\nb", "a\nb", "a\nb", "b\nc", "b"], ids=[1, 1, 1, 1, None]
    )
    assert rows(remove_frequent_lines(docs, 3, 1).select("text"), "text") == [
        ("",),
        ("a",),
        ("a",),
        ("a",),
        ("c",),
    ]


def test_handles_text_with_many_distinct_lines(spark):
    texts = [
        "\n".join(f"line {i}" for i in range(100_000)),
        "line 7\nline 99999",
        "LINE 99999\nown",
    ]
    assert collect_dedup_results(
        remove_frequent_lines(make_documents(spark, texts), 2, 1)
    ) == brute_force_line_dedup(texts, 2)


def test_index_compacts_by_level_and_resumes(spark, tmp_path):
    texts = make_multiline_texts()
    batches = [
        make_documents(spark, texts[offset::5], ids=range(offset, len(texts), 5))
        for offset in range(5)
    ]
    initial_index = LineIndex(spark, tmp_path, min_documents=3, fan_in=2)
    assert initial_index.boilerplate().isEmpty()
    for day, batch in enumerate(batches[:3]):
        initial_index.add(batch, f"day-{day}")
    assert sorted(initial_index.state.levels.values()) == [0, 1]
    assert {path.name for path in tmp_path.glob("run-*")} == set(
        initial_index.state.levels
    )

    resumed_index = LineIndex(spark, tmp_path, min_documents=3, fan_in=2)
    for day, batch in enumerate(batches):
        resumed_index.add(batch, f"day-{day}")
    assert sorted(resumed_index.state.levels.values()) == [0, 2]
    assert collect_dedup_results(
        resumed_index.strip(make_documents(spark, texts))
    ) == brute_force_line_dedup(texts, 3)
    assert "Exchange" not in physical_plan(resumed_index.boilerplate())
    with pytest.raises(ValueError, match="min_documents=3"):
        LineIndex(spark, tmp_path, min_documents=4)


def test_job_matches_reference_sql(spark, source_dir):
    expected = run_statement(statements.BOILERPLATE_LINES, source_dir)
    assert_same_table(jobs.boilerplate_lines(spark, source_dir).toArrow(), expected)
