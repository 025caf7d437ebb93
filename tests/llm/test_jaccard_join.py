from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from parcelwise.llm import jaccard_tiles, jobs, statements
from parcelwise.llm.components import find_connected_components
from parcelwise.llm.count_tree import CountTree
from parcelwise.llm.jaccard_join import drop_near_duplicates, similarity_components
from parcelwise.sources.scratch import ScratchDirectory
from tests.helpers import assert_same_table, make_df, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    apply_random_edits,
    random_text,
    run_statement,
    split_words,
)


def find_component_roots(n_nodes, edges):
    roots = list(range(n_nodes))
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = [low if root == high else root for root in roots]
    return roots


def brute_force_components(texts, shingle_size, threshold):
    words = [split_words(ascii_lower(text)) for text in texts]
    shingle_sets = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(1, len(w) - shingle_size + 1))
            if w
        }
        for w in words
    ]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and len(left & right) >= Fraction(str(threshold)) * len(left | right)
    ]
    roots = find_component_roots(len(texts), edges)
    return [
        (i, len(shingle_sets[i]), roots[i], sum(i in edge for edge in edges))
        for i in range(len(texts))
    ]


def families():
    rng = random.Random(1)
    base_text = random_text(rng, 90)
    chain = [random_text(rng, 120)]
    long_text = random_text(rng, 30_000)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = (
        [apply_random_edits(rng, base_text, rng.randrange(4)) for _ in range(150)]
        + chain
        + [long_text, apply_random_edits(rng, long_text, 200)]
    )
    texts += [
        " ".join(rng.choices("abC", k=rng.randrange(1, 30))) for _ in range(80)
    ] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("size", "threshold", "lane"), [(3, 0.9, 2048), (5, 0.8, 16), (1, 0.5, 64)]
)
def test_components_and_link_counts_match_brute_force(spark, size, threshold, lane):
    texts = families()
    components = similarity_components(
        make_documents(spark, texts), size, threshold, lane_documents=lane
    )
    actual = components.select("doc_id", "n_shingles", "component_id", "n_links")
    assert rows(actual, "doc_id") == brute_force_components(texts, size, threshold)


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of tile rows each join passes to ``with_surviving_pairs``."""
    counts = []
    original = jaccard_tiles.with_surviving_pairs

    def record_row_count(tiles, threshold):
        counts.append(tiles.count())
        return original(tiles, threshold)

    monkeypatch.setattr(jaccard_tiles, "with_surviving_pairs", record_row_count)
    return counts


def test_near_duplicate_cluster_is_linked_without_tiles(spark, tile_rows):
    rng = random.Random(6)
    original = random_text(rng, 200)
    texts = [apply_random_edits(rng, original, 1) for _ in range(1500)] + [
        original
    ] * 20
    components = similarity_components(
        make_documents(spark, texts), 3, 0.9, lane_documents=32
    )
    assert rows(components.groupBy("component_id", "n_links").count()) == [
        (0, len(texts) - 1, len(texts))
    ]
    assert tile_rows == [0]


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    ("size", "threshold", "broadcast_limit"), [(3, 0.9, 10_000), (5, 0.8, -1)]
)
def test_adjacent_clusters_and_outliers_match_brute_force(
    spark, monkeypatch, size, threshold, broadcast_limit
):
    monkeypatch.setattr(
        "parcelwise.sources.scratch.MAX_BROADCAST_ROWS", broadcast_limit
    )
    rng = random.Random(7)
    base_text = random_text(rng, 200)
    originals = [
        base_text,
        apply_random_edits(rng, base_text, 2),
        apply_random_edits(rng, base_text, 5),
        random_text(rng, 150),
    ]
    texts = [
        apply_random_edits(
            rng, rng.choice(originals), rng.choice([0, 1, 1, 1, 1, 2, 3, 6])
        )
        for _ in range(300)
    ]
    components = similarity_components(
        make_documents(spark, texts), size, threshold, lane_documents=24
    )
    actual = components.select("doc_id", "n_shingles", "component_id", "n_links")
    assert rows(actual, "doc_id") == brute_force_components(texts, size, threshold)


def test_similarity_threshold_is_inclusive(spark):
    words = random_text(random.Random(2), 22).split()
    texts = [" ".join(words[:length]) for length in (12, 11, 10)]
    assert rows(
        similarity_components(make_documents(spark, texts), 3, 0.9).select(
            "doc_id", "component_id"
        ),
        "doc_id",
    ) == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]


def test_deduplication_keeps_one_row_per_component(spark):
    rng = random.Random(3)
    first, second, third = (random_text(rng, 200) for _ in range(3))
    texts = [
        first,
        first,
        apply_random_edits(rng, first, 1),
        first.upper(),
        second,
        third,
        "",
        "",
    ]
    deduplicated = drop_near_duplicates(
        make_documents(spark, texts, ids=[4, 4, 9, None, 4, None, 1, 2])
    )
    expected = [(4, first), (4, second), (None, third), (1, ""), (2, "")]
    assert sorted(rows(deduplicated.select("doc_id", "text")), key=repr) == sorted(
        expected, key=repr
    )


def test_count_tree_returns_only_pairs_whose_upper_bound_meets_threshold():
    rng = np.random.default_rng(4)
    counts = rng.poisson(rng.uniform(2, 30, (400, 1)), (400, 4))
    points = np.column_stack([counts, counts.sum(axis=1)])
    tree = CountTree(points, np.arange(400))
    actual = [
        sorted(pair)
        for left, right in tree.join(tree, Fraction(4, 5))
        for pair in zip(left, right)
    ]
    pairs = map(list, combinations(range(400), 2))
    assert sorted(actual) == [
        pair
        for pair in pairs
        if 9 * counts[pair].min(axis=0).sum() >= 4 * counts[pair].sum()
    ]


def test_connected_components_of_long_paths(spark):
    nodes = random.Random(5).sample(range(120), 120)
    edges = [sorted(nodes[i : i + 2], reverse=True) for i in range(119) if i != 70]
    with ScratchDirectory(spark) as scratch:
        edges_df = make_df(
            spark, node=[edge[0] for edge in edges], root=[edge[1] for edge in edges]
        )
        root_by_node = dict(rows(find_connected_components(edges_df, scratch).rows))
    assert [
        root_by_node.get(node, node) for node in range(120)
    ] == find_component_roots(120, edges)


def test_job_matches_reference_sql(spark, source_dir):
    expected = run_statement(statements.SIMILAR_DOCUMENTS, source_dir)
    assert_same_table(jobs.similar_documents(spark, source_dir).toArrow(), expected)
