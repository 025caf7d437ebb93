from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import compress

import pytest

from parcelwise.llm import jobs
from parcelwise.llm.suffix_dedup import remove_repeated_substrings
from tests.helpers import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_text,
    read_sample_table,
)


def brute_force_suffix_dedup(texts, width):
    """Return the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    windows_by_doc = [
        [data[i : i + width] for i in range(len(data) - width + 1)] for data in encoded
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    results = []
    for data, windows in zip(encoded, windows_by_doc):
        keep_mask = bytearray(b"\1" * len(data))
        for start, window in enumerate(windows):
            if counts[window] > 1:
                keep_mask[start : start + width] = bytes(width)
        results.append(
            (
                [run.span() for run in re.finditer(b"\0+", keep_mask)],
                bytes(compress(data, keep_mask)),
            )
        )
    return results


def make_edge_case_texts(width):
    rng = random.Random(width)
    source = random_text(rng, 2 * width)
    multibyte_text = random_text(rng, width, "aéèß€😀")
    texts = [
        *EDGE_CASE_TEXTS,
        multibyte_text,
        apply_random_edits(rng, multibyte_text, 3),
        random_text(rng, 12_000) + source[: width + 7],
    ]
    for length in (width - 1, width, width + 1) * 8:
        passage = random_text(rng, width)[:length]
        texts += [
            f"{random_text(rng, rng.randrange(60))}<{passage}>{random_text(rng, rng.randrange(60))}",
            passage,
        ]
    for _ in range(40):
        start = rng.randrange(len(source))
        texts.append(
            random_text(rng, 9)
            + source[start : start + rng.randrange(width - 5, 2 * width)]
            + random_text(rng, 9)
        )
    texts += [
        "x" * width,
        "y" * (width + 1),
        "ab" * width + random_text(rng, 30),
        random_text(rng, 5) * width,
    ]
    texts += ["".join(rng.choices("ab", (30, 1), k=6 * width)) for _ in range(5)]
    text_to_split = random_text(rng, width)[:width]
    return [
        *texts,
        text_to_split,
        text_to_split[: width // 2],
        text_to_split[width // 2 :],
    ]


@pytest.mark.parametrize(("width", "doublings"), [(400, 3), (44, 2), (33, 4)])
def test_removed_bytes_match_brute_force(spark, width, doublings):
    texts = make_edge_case_texts(width)
    actual = (
        remove_repeated_substrings(make_documents(spark, texts), width, doublings)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (list(map(tuple, row.spans)), row.kept) for row in actual
    ] == brute_force_suffix_dedup(texts, width)


def test_duplicates_are_detected_by_text_not_doc_id(spark):
    first = random_text(random.Random(1), 100)
    second = random_text(random.Random(2), 100)
    result = remove_repeated_substrings(
        make_documents(spark, [first, first, second], ids=[7, 7, 7])
    )
    assert rows(result.select("kept"), "kept") == [(b"",), (b"",), (second.encode(),)]


def test_job_matches_brute_force(spark, tiny_dir):
    docs = read_sample_table(tiny_dir)
    expected = [
        (
            doc["doc_id"],
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc, (spans, retained) in zip(
            docs, brute_force_suffix_dedup([doc["text"] for doc in docs], 400)
        )
        for n_bytes in [len((doc["text"] or "").encode())]
    ]
    assert rows(jobs.repeated_passages(spark, tiny_dir), "doc_id") == sorted(expected)
