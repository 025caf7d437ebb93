from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parcelwise.llm import jobs
from parcelwise.llm.packing import pack_sequences, with_steps
from parcelwise.llm.tiers import pack_pool
from parcelwise.llm.tokenization import Vocabulary
from tests.helpers import physical_plan, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    read_sample_table,
)

FRAGMENTS = [
    *"ab1.é€😀\x00\x1f\x7f\n\t\x85\xa0\u1680\u2003\u205f\u3000",
    " ",
    " ",
    " ",
    "'s",
    "the",
    "<|endoftext|>",
]

load_vocabulary = cache(Vocabulary.from_file)


@cache
def tokenizer(path=None):
    return Tokenizer.from_str(load_vocabulary(path).definition)


def ids_of(text, path=None):
    return tokenizer(path).encode(text or "", add_special_tokens=False).ids


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[getattr(item, key)].append(item)
    return groups


def check_contiguous_total(pieces, position_field):
    total = 0
    for piece in sorted(pieces, key=lambda piece: getattr(piece, position_field)):
        assert getattr(piece, position_field) == total and piece.length > 0
        total += piece.length
    return total


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
@settings(max_examples=400, deadline=None)
def test_encoding_distinct_words_matches_reference_tokenizer(texts):
    assert load_vocabulary().splits_at_words
    assert [
        row.tolist() for row in load_vocabulary().encode(pa.array(texts)).rows()
    ] == list(map(ids_of, texts))


def test_encodes_whole_texts_when_word_splitting_is_unsupported():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    texts = ["Two  Words", ""]
    assert not load_vocabulary(path).splits_at_words
    assert [
        row.tolist() for row in load_vocabulary(path).encode(pa.array(texts)).rows()
    ] == [ids_of(t, path) for t in texts]


@given(
    st.lists(st.integers(1, 12) | st.integers(1, 100), max_size=40), st.integers(0, 3)
)
@settings(deadline=None)
def test_pack_pool_assigns_every_token_once_with_bounded_padding(lengths, max_padding):
    pieces = list(pack_pool(lengths, [8, 16, 32], max_padding))
    packed_lengths = {
        doc: check_contiguous_total(group, "start")
        for doc, group in group_by_key(pieces, "document").items()
    }
    assert packed_lengths == dict(enumerate(lengths))
    sizes = [
        (check_contiguous_total(group, "offset"), group[0].tier)
        for group in group_by_key(pieces, "sequence").values()
    ]
    assert all(size == tier or size < tier == 32 for size, tier in sizes)
    assert sum(tier - size > max_padding for size, tier in sizes) <= 1


def test_long_sequences_are_filled_from_shorter_tiers_without_splitting_documents():
    groups = group_by_key(
        pack_pool([20, 12, 10, 6, 5, 3], [8, 16, 32], 0), "sequence"
    ).values()
    sequences = [(group[0].tier, [piece.length for piece in group]) for group in groups]
    assert sequences == [(32, [20, 12]), (16, [10, 6]), (8, [5, 3])]


def test_packing_preserves_token_ids_across_pools_without_shuffle(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 200_000),
        *(random_text(rng, rng.randrange(300)) for _ in range(100)),
    ]
    docs = make_documents(spark, texts).selectExpr("*", "1 AS key", "2 AS ids")
    packed = pack_sequences(docs, load_vocabulary(), pool_bytes=5000)
    assert "Exchange" not in physical_plan(packed)
    pieces = packed.orderBy("start").collect()
    reassembled = {
        doc_id: b"".join(piece.ids for piece in group)
        for doc_id, group in group_by_key(pieces, "doc_id").items()
    }
    assert reassembled == {
        doc_id: np.array([*ids_of(text), 0], "<u4").tobytes()
        for doc_id, text in enumerate(texts)
    }
    assert all(
        check_contiguous_total(group, "offset") <= group[0].tier
        for group in group_by_key(pieces, "sequence_id").values()
    )


def test_packing_is_independent_of_row_order_within_partition(spark):
    texts = [
        "tie",
        "tie",
        "tie",
        *(random_text(random.Random(seed), 90) for seed in range(20)),
    ]
    doc_ids = [None, 1, 1, *range(20)]
    docs, reversed_docs = (
        make_documents(spark, texts[::step], doc_ids[::step]).coalesce(1)
        for step in (1, -1)
    )
    pieces = rows(pack_sequences(docs, load_vocabulary()), "sequence_id", "offset")
    assert pieces == rows(
        pack_sequences(reversed_docs, load_vocabulary()), "sequence_id", "offset"
    )
    assert Counter(piece[0] for piece in pieces if piece[1] == 0) == Counter(doc_ids)


def test_empty_input_produces_no_pieces(spark):
    assert with_steps(
        pack_sequences(make_documents(spark, []), load_vocabulary())
    ).isEmpty()


def test_job_packs_efficiently_into_balanced_steps(spark, source_dir):
    pieces = jobs.packed_pieces(spark, source_dir).collect()
    token_ids = {
        doc["doc_id"]: np.array([*ids_of(doc["text"]), 0], "<u4")
        for doc in read_sample_table(source_dir)
    }
    assert all(
        piece.ids_crc32
        == zlib.crc32(token_ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    by_doc = group_by_key(pieces, "doc_id")
    assert all(
        check_contiguous_total(by_doc[doc_id], "start")
        == by_doc[doc_id][0].doc_tokens
        == len(token_ids[doc_id])
        for doc_id in token_ids
    )
    sizes = [
        check_contiguous_total(group, "offset")
        for group in group_by_key(pieces, "sequence_id").values()
    ]
    assert max(sizes) == 1024
    assert (
        sum(sizes) / sum(size if size.bit_count() == 1 else 1024 for size in sizes)
        > 0.99
    )

    cost_with_idle_time = incomplete_steps = 0
    for step in group_by_key(pieces, "step").values():
        assert len({piece.tier for piece in step}) == 1
        incomplete_steps += (
            len({piece.sequence_id for piece in step}) * step[0].tier != 8 * 1024
        )
        cost_with_idle_time += 8 * max(
            sum(piece.length**2 for piece in group)
            for group in group_by_key(step, "replica").values()
        )
    assert incomplete_steps <= 3
    assert sum(piece.length**2 for piece in pieces) / cost_with_idle_time > 0.97
