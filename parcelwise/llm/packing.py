"""Hierarchical multi-length packing of documents into training sequences (after Yao et al., 2025).

``pack_sequences`` tokenizes and packs bounded pools of documents within each partition, so no tokens are shuffled.
``schedule_steps`` then sorts all sequences by cost to balance the load across replicas in each training step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from parcelwise.llm import arrays
from parcelwise.llm.arrays import RaggedArray
from parcelwise.llm.documents import select_keyed_texts
from parcelwise.llm.tiers import pack_pool
from parcelwise.llm.tokenization import Vocabulary
from parcelwise.operators.ordering import add_row_numbers
from parcelwise.sources.scratch import ScratchDirectory

_SEQUENCES_PER_PARTITION = 2**36
_TOKENS_PER_BATCH = 2**19
_PIECE_FIELDS = ("start", "length", "doc_tokens", "sequence_id", "offset", "tier")


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    tiers: Sequence[int] = (256, 512, 1024),
    separator: int = 0,
    max_padding: int = 4,
    pool_bytes: int = 2**25,
) -> DataFrame:
    """Pack documents, each followed by the ``separator`` token id, into sequences of the context sizes in ``tiers``.

    Returns one row per document piece: ``doc_id``, the piece's ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id``, its ``offset`` in that sequence, the sequence's ``tier``, and the token
    ``ids`` as little-endian uint32. Every token is in exactly one piece. See ``pack_pool`` for ``max_padding``. Each
    pool holds up to about ``pool_bytes`` of text, and at most one sequence per pool exceeds ``max_padding``.

    A null or empty text yields only the separator, and texts are never truncated. Duplicate rows are each packed,
    document ids may be null, and other columns are ignored. Ties are broken by a hash of id and text, so the output
    is deterministic for a given partitioning, including on retries.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or max_padding < 0:
        raise ValueError(
            "tiers must be positive context sizes, and max_padding must not be negative"
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for batch in batches:
            for start, end in arrays.split_ranges_by_size(
                arrays.ragged_from_strings(batch["text"]).offsets, pool_bytes
            ):
                pool = batch.slice(start, end - start)
                tokens = vocabulary.encode(pool["text"])
                pieces = np.array(
                    sorted(pack_pool((tokens.lengths + 1).tolist(), tiers, max_padding))
                )
                first_sequence_id = (
                    pool["partition"][0].as_py() * _SEQUENCES_PER_PARTITION
                    + n_sequences
                )
                n_sequences += int(pieces[:, 3].max()) + 1
                yield from _build_piece_batches(
                    pool["doc_id"], tokens, separator, pieces, first_sequence_id
                )

    texts = select_keyed_texts(docs).sortWithinPartitions("key")
    schema = ", ".join(
        [
            texts.select("doc_id").schema.toDDL(),
            *(f"`{name}` long" for name in _PIECE_FIELDS),
            "ids binary",
        ]
    )
    return texts.select(
        "doc_id", "text", spark_partition_id().alias("partition")
    ).mapInArrow(pack_partition, schema)


def schedule_steps(
    pieces: DataFrame, replicas: int = 8, replica_tokens: int = 1024
) -> DataFrame:
    """Assign each ``sequence_id`` to a training ``step`` and a data-parallel ``replica``.

    All sequences in a step share a tier, and each replica gets as many as fit in ``replica_tokens`` (at least one).
    Sequences are grouped by similar attention cost, the sum of squared piece lengths, to avoid stragglers. Only a
    tier's last step can be incomplete. Steps are ordered by tier and cost, so trainers should read them in random order.
    """
    sequences = pieces.groupBy("sequence_id", "tier").agg(
        expr("sum(length * length) AS cost")
    )
    ordered = add_row_numbers(
        sequences, "tier", "cost", "sequence_id", name="place", start=0
    )
    step = replica = lit(None).cast("long")
    row_offset = step_offset = 0
    for tier, n_sequences in sorted(ordered.groupBy("tier").count().collect()):
        sequences_per_step = replicas * max(1, replica_tokens // tier)
        in_tier = col("tier") == tier
        step = when(
            in_tier,
            expr(f"{step_offset} + (place - {row_offset}) DIV {sequences_per_step}"),
        ).otherwise(step)
        replica = when(in_tier, (col("place") - row_offset) % replicas).otherwise(
            replica
        )
        row_offset = row_offset + n_sequences
        step_offset = step_offset + -(-n_sequences // sequences_per_step)
    return ordered.select("sequence_id", step.alias("step"), replica.alias("replica"))


def with_steps(
    pieces: DataFrame, replicas: int = 8, replica_tokens: int = 1024
) -> DataFrame:
    """Add ``step`` and ``replica`` columns, materializing the pieces first so that packing runs only once."""
    with ScratchDirectory(pieces.sparkSession) as scratch:
        materialized = scratch.keep(pieces.drop("step", "replica")).rows
        schedule = scratch.keep(schedule_steps(materialized, replicas, replica_tokens))
    return materialized.join(schedule.hashed, "sequence_id").select(
        *materialized.columns, "step", "replica"
    )


def _build_piece_batches(
    doc_ids: pa.Array,
    tokens: RaggedArray,
    separator: int,
    pieces: np.ndarray,
    first_sequence_id: int,
) -> Iterator[pa.RecordBatch]:
    """Yield record batches for a pool's ``pieces``, which must be in document order to align with the token buffer."""
    doc_tokens = tokens.lengths + 1
    for doc_start, doc_end in arrays.split_ranges_by_size(
        tokens.offsets, _TOKENS_PER_BATCH
    ):
        doc_index, start, length, sequence, offset, tier = pieces[
            slice(*np.searchsorted(pieces[:, 0], [doc_start, doc_end]))
        ].T
        bounds = tokens.offsets[doc_start : doc_end + 1]
        token_ids = np.insert(
            tokens.values[bounds[0] : bounds[-1]], bounds[1:] - bounds[0], separator
        ).astype("<u4")
        buffers = [
            None,
            pa.py_buffer((4 * arrays.lengths_to_offsets(length)).astype(np.int32)),
            pa.py_buffer(token_ids),
        ]
        metadata = (
            start,
            length,
            doc_tokens[doc_index],
            first_sequence_id + sequence,
            offset,
            tier,
        )
        piece_tokens = pa.Array.from_buffers(pa.binary(), len(length), buffers)
        yield pa.record_batch(
            [doc_ids.take(doc_index), *map(pa.array, metadata), piece_tokens],
            ["doc_id", *_PIECE_FIELDS, "ids"],
        )
