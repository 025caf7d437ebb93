from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelwise.llm import jobs
from parcelwise.llm.decontamination import find_contamination
from parcelwise.llm.tiling import greedy_string_tiling
from tests.helpers import make_df, rows
from tests.llm.corpora import make_documents, random_text, read_sample_table

tokens = st.lists(st.integers(0, 2), max_size=30)


def brute_force_tiles(item, text, min_length):
    item, text, tiles = list(item), list(text), []
    while True:
        best = (0, 0, min_length - 1)
        for i in range(len(item)):
            for j in range(len(text)):
                length = 0
                while (
                    i + length < len(item)
                    and j + length < len(text)
                    and item[i + length] == text[j + length]
                ):
                    length += 1
                best = (i, j, length) if length > best[2] else best
        i, j, length = best
        if length < min_length:
            return tiles
        item[i : i + length], text[j : j + length] = ["marked item"] * length, [
            "marked text"
        ] * length
        tiles.append(best)


@given(tokens, tokens, st.integers(1, 4))
@settings(max_examples=300, deadline=None)
def test_tiles_match_brute_force(item, text, min_length):
    assert greedy_string_tiling(item, text, min_length) == brute_force_tiles(
        item, text, min_length
    )


@pytest.mark.parametrize("template", [[], list("stuvwx")])
def test_contamination_matches_all_pairs_tiling(spark, template):
    rng = random.Random(1)
    items = [template + rng.choices("abcd", k=rng.randrange(2, 25)) for _ in range(12)]
    texts = [
        rng.choices("abcde", k=rng.randrange(90)) + template * (i % 2)
        for i in range(60)
    ]
    expected = []
    for text in texts:
        tilings = [brute_force_tiles(item, text, 4) for item in items]
        coverages = [
            sum(tile[2] for tile in tiles) / len(item)
            for item, tiles in zip(items, tilings)
        ]
        best = coverages.index(max(coverages))
        n_matches = sum(coverage >= 0.5 for coverage in coverages)
        expected.append(
            (True, n_matches, best, coverages[best], tilings[best])
            if n_matches
            else (False, 0, None, 0, [])
        )
    benchmark = make_df(spark, item_id=range(12), text=list(map(" ".join, items)))
    result = find_contamination(
        make_documents(spark, list(map(" ".join, texts))), benchmark
    )
    assert [row[4:] for row in rows(result, "doc_id")] == expected
    assert {row[0] for row in expected} == {True, False}


def test_detects_reordered_uppercased_and_partial_items(spark):
    # The benchmark item and its corrupted copies are synthetic.
    rng = random.Random(2)
    item = random_text(rng, 40, "abcdéñ")
    words = item.split()
    texts = [
        f" {random_text(rng, 9)} ".join(
            " ".join(words[start : start + 5]) for start in range(35, -1, -5)
        ),
        "“" + item.upper().replace(" ", ",\n") + "”",
        f"{random_text(rng, 50_000)} {item}",
        " ".join(words[3:16]),
        " ".join(words[3:15]),
        " ".join(words[:8] * 5),
        " ".join(reversed(words)),
    ]
    benchmark = make_df(
        spark,
        item_id=[9, 5, None, 1, 2, 3],
        text=[item, item.upper(), item, None, "", words[0]],
    )
    result = find_contamination(make_documents(spark, texts), benchmark).select(
        "doc_id", "item_id", "n_items", "coverage"
    )
    expected = [(5, 1, 1.0)] * 3 + [(5, 1, 13 / 40)] + [(None, 0, 0.0)] * 3
    assert [row[1:] for row in rows(result, "doc_id")] == expected


def test_empty_benchmark_flags_nothing(spark):
    benchmark = make_df(spark, item_id=[1], text=["a b c d"]).limit(0)
    assert (
        not find_contamination(make_documents(spark, ["a b c d"]), benchmark)
        .first()
        .contaminated
    )


def test_job_flags_only_documents_containing_benchmark_items(spark, source_dir):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", (text or "").casefold()))

    items = [
        normalize(item["text"]) for item in read_sample_table(source_dir, "benchmark")
    ]
    texts = {
        doc["doc_id"]: normalize(doc["text"]) for doc in read_sample_table(source_dir)
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert expected_ids
    assert {
        row.doc_id
        for row in jobs.benchmark_leaks(spark, source_dir)
        .where("contaminated")
        .collect()
    } == expected_ids
