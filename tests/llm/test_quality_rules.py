from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from parcelwise.llm import jobs, sketches
from parcelwise.llm.quality_rules import QualityRules, compute_text_counts
from tests.helpers import make_df, physical_plan, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    read_sample_table,
    split_words,
)

BASE_RULE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def by_brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def with_symbols(text):
    return text.replace(" ", " #")


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    passage = random_text(rng, 20)
    texts = [
        "".join(
            rng.choices(["a", "b", "é#", " ", " ", "\n", "\r"], k=rng.randrange(200))
        )
        for _ in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a",
        "a a a",
        "a a a a",
        random_text(rng, 49),
        random_text(rng, 50),
        random_text(rng, 40_000, "ab"),
    ]
    texts += [
        f"{passage} {random_text(rng, 40)} {passage}",
        f"{passage} {random_text(rng, 39)} {passage}",
    ]
    result = (
        QualityRules()
        .judge(make_documents(spark, texts))
        .select("doc_id", *BASE_RULE_COLUMNS)
    )
    assert [row[1:] for row in rows(result, "doc_id")] == list(
        map(by_brute_force, texts)
    )


def test_thresholds_are_per_source_with_language_fallback_for_small_groups(spark):
    rng = random.Random(2)
    texts = [random_text(rng, 80) for _ in range(260)]
    texts[197:] = map(with_symbols, texts[197:])
    sources = [None] * 198 + ["rare"] * 2 + ["code"] * 60
    result = QualityRules().judge(
        make_documents(spark, texts, lang=None, source=sources)
    )
    rejected = result.where("NOT kept").select("doc_id", "failed_signals")
    assert rows(rejected, "doc_id") == [
        (doc_id, ["symbols"]) for doc_id in (197, 198, 199)
    ]


def test_thresholds_use_sketches_from_previous_batches(spark):
    rng, rules = random.Random(3), QualityRules()
    previous_sketch = rules.sketch(
        compute_text_counts(
            make_documents(spark, [random_text(rng, 80) for _ in range(60)])
        )
    )
    batch = make_documents(spark, [with_symbols(random_text(rng, 80))])
    assert rules.judge(batch).first().kept
    assert not rules.judge(batch, previous_sketch).first().kept


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.append(np.random.default_rng(4).lognormal(0, 3, 900), np.zeros(100))
    df = make_df(spark, everything=[1] * 1000, part=np.arange(1000) % 7, x=values)
    partial_sketches = sketches.sketch(df, ["everything", "part"], "x")
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.9}
    actual = sketches.estimate_quantiles(
        sketches.merge(partial_sketches, ["everything"]), ["everything"], probabilities
    ).first()
    expected = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert actual[2:] == pytest.approx(expected, rel=sketches.RELATIVE_ERROR)


def test_text_counts_use_no_python_udfs_or_shuffle(spark):
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        physical_plan(compute_text_counts(make_documents(spark, EDGE_CASE_TEXTS))),
    )


def test_job_rejects_low_quality_and_keeps_clean_documents(spark, source_dir):
    verdicts = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, source_dir).collect()
    }
    assert all(
        verdicts[doc["doc_id"]][1:7] == by_brute_force(doc["text"])
        for doc in read_sample_table(source_dir)
    )
    labelled = [
        (label["quality"], verdicts[label["doc_id"]])
        for label in read_sample_table(source_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept
                for quality, row in labelled
                if quality == 1 and not row.base_failed
            ]
        )
        > 0.98
    )
    assert np.mean([row.kept for quality, row in labelled if quality == 0]) < 0.05
