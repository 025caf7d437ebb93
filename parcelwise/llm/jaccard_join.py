"""An exact Jaccard self-join on word shingles, using R-trees over count vectors.

1. Documents with identical shingle sets are deduplicated into one node, so duplicates never expand into pairs.
2. Similar sets must share one of their rarest shingles (prefix filtering). Each prefix shingle is a blocking key.
   Large blocks are salted, and each pair of salt buckets forms a tile of bounded size, which is how Spark partitions
   the index. In skewed blocks, pairs within a dense cluster (see ``crowds``) are known to be linked and are skipped.
3. Each tile indexes its nodes' count vectors in R-trees and joins them, bounding overlap by the sum of minima.
4. Shingle sets are sent to a tile for verification only for nodes in a candidate pair. A pair is counted only in the
   block of its first common shingle. Each tile returns link counts and a spanning forest instead of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    isnull,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from parcelwise.llm import arrays, jaccard_tiles
from parcelwise.llm.arrays import RaggedArray
from parcelwise.llm.components import find_connected_components
from parcelwise.llm.crowds import find_dense_clusters
from parcelwise.llm.documents import (
    document_key,
    select_keyed_texts,
    restore_input_columns,
    join_document_results,
    prefix_input_columns,
)
from parcelwise.llm.shingles import Shingler
from parcelwise.session import overriding
from parcelwise.sources.scratch import ScratchDirectory, StoredTable

_COUNT_VECTOR_SIZE = 64
_SHINGLES_PER_SALT = 2**20
# Tasks process one slice or tile at a time, so larger batches would only use more memory.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def similarity_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    lane_documents: int = 2048,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Adds ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``n_links`` (the number of
    other rows linked to this one). Null or blank text has an empty set and no links. Texts are never truncated, and
    duplicate rows link to each other. Rows with a null id are linked as usual but ignored when choosing the smallest
    id. ``lane_documents`` is the target size of a salt bucket (one side of a tile) and does not affect the result.
    """
    with ScratchDirectory(docs.sparkSession) as scratch, overriding(
        docs.sparkSession, _SMALL_BATCH_CONF
    ):
        components = _assign_components(
            docs, shingle_words, threshold, lane_documents, scratch
        )
        results = scratch.keep(
            components.select("key", "n_shingles", "component_id", "n_links")
        )
    return restore_input_columns(
        join_document_results(docs, results.hashed),
        "n_shingles",
        "component_id",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    lane_documents: int = 2048,
) -> DataFrame:
    """Keep the row with the smallest id in each component found by ``similarity_components``.

    Among rows with the same id and text, an arbitrary one is kept. Blank documents with different ids are all kept.
    """
    with ScratchDirectory(docs.sparkSession) as scratch, overriding(
        docs.sparkSession, _SMALL_BATCH_CONF
    ):
        components = _assign_components(
            docs, shingle_words, threshold, lane_documents, scratch
        )
        duplicate_keys = scratch.keep(components.where("key != keeper").select("key"))
    return restore_input_columns(
        prefix_input_columns(docs, document_key())
        .dropDuplicates(["key"])
        .join(duplicate_keys.hashed, "key", "left_anti")
    )


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    lane_documents: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return one row per document key, with its component and the key of that component's canonical document."""
    if not 0 < threshold <= 1 or min(shingle_words, lane_documents) < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words and lane_documents positive"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = select_keyed_texts(docs)
    shingler = Shingler.fit(texts, shingle_words)

    signatures = scratch.store(_build_signatures(texts, shingler, min_similarity))
    by_digest = signatures.rows.where("n_shingles > 0").groupBy("digest")
    nodes = scratch.store(
        by_digest.agg(F.min("row").alias("node"), count("*").alias("copies"))
    )
    node_signatures = signatures.rows.join(nodes.hashed, expr("row = node"))
    # A node's load is its shingle count, clamped so that a salt bucket fits between 1 and about lane_documents nodes.
    load_expr = f"least(greatest(n_shingles, {_SHINGLES_PER_SALT // lane_documents}), {_SHINGLES_PER_SALT}) AS load"
    points = scratch.store(
        node_signatures.selectExpr(
            "node", "key", "copies", load_expr, "point", "rarest"
        )
    ).rows

    def load_shingle_sets(selected_nodes: DataFrame) -> DataFrame:
        node_keys = scratch.store(
            points.join(selected_nodes, "node", "left_semi").select(
                "key", "node", "copies"
            )
        )
        return _build_shingle_sets(
            texts.join(node_keys.lookup, "key").dropDuplicates(["node"]), shingler
        )

    blocks = scratch.store(_find_shared_blocks(points))
    skewed_blocks = scratch.store(
        blocks.rows.withColumn("lanes", _salt_count("load")).where("lanes > 1")
    )
    clusters = find_dense_clusters(
        points, skewed_blocks, load_shingle_sets, min_similarity, scratch
    )
    cluster_lookup = clusters.lookup.selectExpr("node", "root AS crowd")
    layout = scratch.store(_layout(blocks.rows, points.join(cluster_lookup, "node")))
    scratch.release(blocks)

    tiles = _assign_tiles(points, cluster_lookup, layout)
    candidates = scratch.store(
        jaccard_tiles.with_surviving_pairs(tiles, min_similarity)
    )
    shingle_sets = load_shingle_sets(candidates.rows)
    linked_nodes = scratch.store(
        jaccard_tiles.verify_candidate_pairs(
            shingle_sets.join(candidates.hashed, "node"), min_similarity
        )
    )
    return _label_documents(
        signatures, nodes, linked_nodes.rows.unionByName(clusters.rows), scratch
    )


def _build_signatures(
    texts: DataFrame, shingler: Shingler, threshold: Fraction
) -> DataFrame:
    """Compute each row's shingle set size, digest, count vector and rarest shingles, and add a unique ``row`` id."""
    signature_fields = (
        "n_shingles long, digest binary, point array<int>, rarest array<long>"
    )
    schema = f"{texts.drop('text').schema.toDDL()}, {signature_fields}"
    signatures = texts.mapInArrow(
        partial(_build_signature_batches, shingler=shingler, threshold=threshold),
        schema,
    )
    return signatures.withColumn("row", monotonically_increasing_id())


def _build_signature_batches(
    batches: Iterator[pa.RecordBatch], shingler: Shingler, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches):
        shingle_sets = shingler.sets(batch["text"])
        sizes = shingle_sets.lengths
        bucket_indices = np.repeat(
            np.arange(len(batch)) * _COUNT_VECTOR_SIZE, sizes
        ) + (shingle_sets.values & (_COUNT_VECTOR_SIZE - 1))
        counts = np.bincount(
            bucket_indices, minlength=len(batch) * _COUNT_VECTOR_SIZE
        ).reshape(-1, _COUNT_VECTOR_SIZE)
        points = np.column_stack([counts, sizes]).astype(np.int32)
        # A similar set lacks at most (1 - threshold) of this set's shingles, so it must overlap any longer prefix.
        prefix_lengths = np.minimum(
            sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
            + 1,
            sizes,
        )
        prefixes = RaggedArray(
            shingle_sets.values[
                arrays.ranges(shingle_sets.offsets[:-1], prefix_lengths)
            ],
            arrays.lengths_to_offsets(prefix_lengths),
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets.rows()
                ],
                "point": pa.FixedSizeListArray.from_arrays(
                    points.ravel(), _COUNT_VECTOR_SIZE + 1
                ).cast(pa.list_(pa.int32())),
                "rarest": prefixes.to_arrow(),
            }
        )


def _find_shared_blocks(points: DataFrame) -> DataFrame:
    """Return each ``block`` that contains more than one node, with its total ``load``."""
    block_nodes = points.select("node", "load", explode("rarest").alias("block"))
    fingerprint_expr = "struct(count(*) AS count, sum(load) AS load, min(node), bit_xor(xxhash64(node))) AS members"
    shared_blocks = (
        block_nodes.groupBy("block")
        .agg(expr(fingerprint_expr))
        .where("members.count > 1")
    )
    # Deduplicate blocks with identical members: only the first can be a pair's first common shingle.
    return (
        shared_blocks.groupBy("members")
        .agg(F.min("block").alias("block"))
        .select("block", "members.load")
    )


def _salt_count(load_expr: str) -> Column:
    return ceil(expr(load_expr) / _SHINGLES_PER_SALT)


def _layout(blocks: DataFrame, clustered_points: DataFrame) -> DataFrame:
    """Compute the number of salt buckets (``lanes``) for each block.

    The first ``open_lanes`` buckets hold the nodes outside the block's largest cluster (``main_crowd``). Blocks with
    no such nodes are dropped.
    """
    block_nodes = clustered_points.select(
        "crowd", "load", explode("rarest").alias("block")
    )
    cluster_loads = block_nodes.groupBy("block", "crowd").agg(
        F.sum("load").alias("load")
    )
    largest_clusters = cluster_loads.groupBy("block").agg(
        F.max(struct("load", "crowd")).alias("main")
    )
    num_cluster_salts = _salt_count("coalesce(main.load, 0)")
    num_other_salts = _salt_count("load - coalesce(main.load, 0)")
    layout = {
        "main_crowd": col("main.crowd"),
        "open_lanes": num_other_salts,
        "lanes": num_other_salts + num_cluster_salts,
    }
    return (
        blocks.join(largest_clusters, "block", "left")
        .withColumns(layout)
        .select("block", *layout)
        .where("open_lanes > 0")
    )


def _assign_tiles(
    points: DataFrame, cluster_lookup: DataFrame, layout: StoredTable
) -> DataFrame:
    """Replicate each node's count vector to its tiles in each of its blocks.

    There is one tile per pair of salt buckets, unless both buckets belong to the block's largest cluster.
    """
    block_nodes = points.select(
        "node", posexplode("rarest").alias("place", "block")
    ).join(layout.lookup, "block")
    blocks_by_node = block_nodes.groupBy("node").agg(
        collect_list(struct("place", *layout.rows.columns)).alias("blocks")
    )
    preceding_exprs = ", ".join(
        f"coalesce(get(rarest, place - {offset}), -1 - node)" for offset in range(1, 5)
    )
    cluster_salt_expr = "open_lanes + pmod(xxhash64(node), lanes - open_lanes)"
    salt_expr = (
        f"IF(crowd = main_crowd, {cluster_salt_expr}, pmod(xxhash64(node), open_lanes))"
    )
    return (
        points.join(blocks_by_node.hint("shuffle_hash"), "node")
        .join(cluster_lookup, "node", "left")
        .select(
            "node",
            "point",
            "rarest",
            coalesce("crowd", "node").alias("crowd"),
            inline("blocks"),
        )
        .withColumns(
            {"preceding": expr(f"array({preceding_exprs})"), "lane": expr(salt_expr)}
        )
        .withColumn(
            "other",
            expr("explode(sequence(0, IF(lane < open_lanes, lanes, open_lanes) - 1))"),
        )
        .withColumn("tile", expr("least(lane, other) * lanes + greatest(lane, other)"))
        .selectExpr(
            "block",
            "tile",
            "int(sign(lane - other)) AS side",
            "node",
            "crowd",
            "place",
            "preceding",
            "point",
        )
    )


def _build_shingle_sets(texts: DataFrame, shingler: Shingler) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            yield batch.drop_columns("text").append_column(
                "shingles", shingler.sets(batch["text"]).to_arrow()
            )

    return texts.select("node", "copies", "text").mapInArrow(
        shingle_batches, "node long, copies long, shingles array<long>"
    )


def _label_documents(
    signatures: StoredTable,
    nodes: StoredTable,
    linked_nodes: DataFrame,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Compute each node's connected component and link count, and join them back to its documents."""
    roots = find_connected_components(linked_nodes.where("node != root"), scratch)
    link_counts = linked_nodes.groupBy("node").agg(F.sum("links").alias("links"))
    labelled_nodes = nodes.rows.join(roots.lookup, "node", "left").join(
        link_counts, "node", "left"
    )
    label_exprs = (
        "coalesce(root, node) AS root",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    digest_labels = scratch.store(
        labelled_nodes.selectExpr("digest", *label_exprs).where("n_links > 0")
    )

    documents = signatures.rows.select(
        "key", "doc_id", "n_shingles", "digest"
    ).distinct()
    labelled_docs = scratch.store(
        documents.join(digest_labels.lookup, "digest", "left").drop("digest")
    ).rows
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "key")
    linked_docs = labelled_docs.where("root IS NOT NULL")
    singleton_docs = labelled_docs.where("root IS NULL")
    canonical_docs = scratch.store(
        linked_docs.groupBy("root").agg(F.min(sort_key).alias("first"))
    )
    return (
        linked_docs.join(canonical_docs.lookup, "root")
        .unionByName(singleton_docs.withColumn("first", sort_key))
        .fillna(0, ["n_links"])
        .selectExpr(
            "key",
            "n_shingles",
            "first.doc_id AS component_id",
            "n_links",
            "first.key AS keeper",
        )
    )
