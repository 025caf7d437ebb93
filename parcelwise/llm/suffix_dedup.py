"""Exact substring deduplication: remove long repeated byte strings from a corpus using distributed prefix doubling.

Sorting one suffix per byte would shuffle a hundred times the corpus size, so this uses a sparse suffix array that
still finds every match:

1. Split texts into ``regions``. A region whose seed occurs once contains only unique suffixes and is dropped.
   Identical regions are deduplicated into a single excerpt, weighted by its occurrence count.
2. Sample suffixes at a fixed stride aligned to each excerpt's anchor, so identical windows are sampled at the same
   offsets.
3. Sort and rerank pairs of ranks at doubling offsets, discarding each suffix as soon as it is unique
   (Manber and Myers, 1993; with discarding, Dementiev et al., 2008).
4. Run a final ranking that extends the sorted prefix on both sides to a full window, for every alignment. This
   makes the result byte-exact.

Each ranking aggregates by key before sorting, so a passage shared by most documents takes only one row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from parcelwise.llm.documents import (
    select_keyed_texts,
    spread,
    restore_input_columns,
    join_document_results,
)
from parcelwise.llm.regions import extract_regions
from parcelwise.operators.columns import with_expressions
from parcelwise.sources.scratch import ScratchDirectory, StoredTable

_REGION_CONTENT_KEY = ["seed", "digest"]
_CONTEXT_KEY = ["rank", "lead", "flanks"]


@dataclass(frozen=True)
class _SuffixSampling:
    """Suffix sampling parameters for windows of ``width`` bytes."""

    width: int
    doublings: int

    @property
    def stride(self) -> int:
        """The largest stride at which every window contains the full sorted prefix of a sampled suffix."""
        return (self.width + 1) // (2**self.doublings + 1)

    @property
    def depth(self) -> int:
        """The length of the sorted prefixes."""
        return self.stride * 2**self.doublings


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, doublings: int = 3
) -> DataFrame:
    """Remove every byte of UTF-8 text covered by a ``min_bytes``-byte substring that occurs more than once.

    Adds ``spans``, the maximal removed ranges as ``start`` and ``end`` byte offsets, and ``kept``, the remaining
    bytes. ``kept`` is binary because a span boundary may split a character.

    All occurrences are removed, including overlapping ones and repeats within a document. Matches never cross
    document boundaries. Null text is treated as empty, texts are never truncated, IDs may be null, and duplicate
    rows count as repeats. ``doublings`` does not affect the result.
    """
    sampling = _SuffixSampling(min_bytes, doublings)
    if not 32 <= min_bytes <= 2**20 or doublings < 1 or sampling.stride < 1:
        raise ValueError(
            "min_bytes must be from 32 to 2**20, and 2**doublings from 2 to min_bytes"
        )
    texts = select_keyed_texts(docs)
    with ScratchDirectory(docs.sparkSession) as scratch:
        regions = _regions_with_shared_seeds(texts, min_bytes, scratch)
        excerpts = _extract_distinct_regions(regions.rows, texts, scratch).rows
        suffixes = _find_tied_suffixes(excerpts, sampling, scratch)
        excerpt_spans = _merged(
            _find_repeated_windows(suffixes.rows, excerpts, sampling, scratch),
            "excerpt",
        )
        content_spans = scratch.store(
            excerpt_spans.join(excerpts, "excerpt").select(
                *_REGION_CONTENT_KEY, "spans"
            )
        )
        region_spans = regions.rows.join(
            content_spans.hashed, _REGION_CONTENT_KEY
        ).withColumn("span", explode("spans"))
        last_copy_start = f"start + (copies - 1) * (length - {min_bytes - 1})"
        spans = region_spans.selectExpr(
            "key", "start + span.start AS start", f"{last_copy_start} + span.end AS end"
        )
        doc_spans = scratch.keep(_merged(spans, "key"))
    return restore_input_columns(
        _remove_spans(join_document_results(spread(docs), doc_spans.hashed)),
        "spans",
        "kept",
    )


def _regions_with_shared_seeds(
    texts: DataFrame, width: int, scratch: ScratchDirectory
) -> StoredTable:
    regions = scratch.store(extract_regions(texts, width))
    seed_counts = regions.rows.groupBy("seed").agg(F.sum("copies").alias("copies"))
    shared_seeds = scratch.store(seed_counts.where("copies > 1").select("seed"))
    candidate_regions = scratch.store(
        regions.rows.join(shared_seeds.hashed, "seed", "left_semi")
    )
    scratch.release(regions, shared_seeds)
    return candidate_regions


def _extract_distinct_regions(
    regions: DataFrame, texts: DataFrame, scratch: ScratchDirectory
) -> StoredTable:
    """Deduplicate regions, giving each an ID, a ``weight`` and its ``content``, read from any one occurrence."""
    occurrence = F.min(struct("key", "start", "length", "anchor")).alias("at")
    distinct_regions = regions.groupBy(*_REGION_CONTENT_KEY).agg(
        F.sum("copies").alias("weight"), occurrence
    )
    region = struct(
        *_REGION_CONTENT_KEY, "weight", "at.start", "at.length", "at.anchor"
    )
    doc_regions = scratch.store(
        distinct_regions.groupBy("at.key").agg(collect_list(region).alias("orders"))
    )
    sources = (
        texts.selectExpr("key", "binary(text) AS text")
        .join(doc_regions.hashed, "key")
        .dropDuplicates(["key"])
    )
    excerpts = sources.selectExpr("text", "inline(orders)").selectExpr(
        "monotonically_increasing_id() AS excerpt",
        *_REGION_CONTENT_KEY,
        "weight",
        "anchor",
        "substring(text, start + 1, length) AS content",
    )
    return scratch.store(excerpts)


def _find_tied_suffixes(
    excerpts: DataFrame, sampling: _SuffixSampling, scratch: ScratchDirectory
) -> StoredTable:
    """Return sampled suffixes whose ``sampling.depth``-byte prefix is not unique, with that prefix's ``rank``."""
    stride = sampling.stride
    position_expr = f"explode(sequence(int(anchor % {stride}), length(content) - {2 * stride}, {stride})) AS position"
    # The initial ranks are hashes of stride-sized blocks, so no sort is needed.
    pairs = excerpts.selectExpr(
        "excerpt", "weight", "content", position_expr
    ).selectExpr(
        "excerpt",
        "position",
        "weight",
        f"xxhash64(substring(content, position + 1, {stride})) AS head",
        f"xxhash64(substring(content, position + 1 + {stride}, {stride})) AS tail",
    )
    suffixes = _rerank(pairs, scratch)
    for doubling in range(1, sampling.doublings):
        if not suffixes.count:
            break
        rank_pairs = scratch.store(
            _build_rank_pairs(suffixes.rows, stride * 2**doubling)
        )
        scratch.release(suffixes)
        suffixes = _rerank(rank_pairs.rows, scratch)
        scratch.release(rank_pairs)
    return suffixes


def _build_rank_pairs(suffixes: DataFrame, offset: int) -> DataFrame:
    """Pair each suffix's rank with the rank of the suffix ``offset`` bytes later.

    If the later suffix was already discarded, the current one is unique and is dropped too.
    """
    frame = f"PARTITION BY excerpt ORDER BY position RANGE BETWEEN {offset} FOLLOWING AND {offset} FOLLOWING"
    pairs = suffixes.selectExpr(
        "excerpt",
        "position",
        "weight",
        "rank AS head",
        f"max(rank) OVER ({frame}) AS tail",
    )
    return pairs.where("tail IS NOT NULL")


def _rerank(pairs: DataFrame, scratch: ScratchDirectory) -> StoredTable:
    """Sort the rank pairs that occur more than once, and rerank their suffixes in that order."""
    tied_pairs = (
        pairs.groupBy("head", "tail")
        .agg(F.sum("weight").alias("occurrences"))
        .where("occurrences > 1")
    )
    sorted_pairs = tied_pairs.select("head", "tail").orderBy("head", "tail")
    ranks = scratch.store(
        sorted_pairs.withColumn("rank", monotonically_increasing_id())
    )
    suffixes = scratch.store(
        pairs.join(ranks.hashed, ["head", "tail"]).drop("head", "tail")
    )
    scratch.release(ranks)
    return suffixes


def _find_repeated_windows(
    suffixes: DataFrame,
    excerpts: DataFrame,
    sampling: _SuffixSampling,
    scratch: ScratchDirectory,
) -> DataFrame:
    """For each tied suffix, return the ``start`` and ``end`` of the repeated windows in which it is the first sample.

    Each window consists of the suffix's sorted prefix plus part of ``flanks``, which holds the ``lead`` bytes before
    the prefix followed by the bytes after it. The windows all overlap, so only the first and last repeated ones matter.
    """
    context_length = sampling.width - sampling.depth
    by_excerpt = suffixes.groupBy("excerpt").agg(
        collect_list(struct("position", "rank")).alias("suffixes")
    )
    before = "position - lead + 1, lead"
    after = f"position + {sampling.depth + 1}, {context_length}"
    contexts = scratch.store(
        excerpts.join(by_excerpt.hint("shuffle_hash"), "excerpt")
        .select("excerpt", "weight", "content", inline("suffixes"))
        .withColumn("lead", least("position", lit(sampling.stride - 1)))
        .withColumn(
            "flanks",
            expr(f"concat(substring(content, {before}), substring(content, {after}))"),
        )
        .where(f"length(flanks) >= {context_length}")
        .drop("content")
    )
    distinct_contexts = contexts.rows.groupBy(*_CONTEXT_KEY).agg(
        F.sum("weight").alias("weight"),
        F.min("excerpt").alias("excerpt"),
        F.min("position").alias("position"),
    )
    unique_alignments = _find_unique_alignments(
        scratch.store(distinct_contexts).rows, context_length, scratch
    )
    repeated_expr = f"array_except(sequence(0, length(flanks) - {context_length}), coalesce(unique, array()))"
    return (
        contexts.rows.join(unique_alignments, ["excerpt", "position"], "left")
        .selectExpr(
            "excerpt", "position - lead AS origin", f"{repeated_expr} AS repeated"
        )
        .where("size(repeated) > 0")
        .selectExpr(
            "excerpt",
            "origin + repeated[0] AS start",
            f"origin + array_max(repeated) + {sampling.width} AS end",
        )
    )


def _find_unique_alignments(
    contexts: DataFrame, context_length: int, scratch: ScratchDirectory
) -> DataFrame:
    """For each suffix with windows that occur only once, return their start offsets within ``flanks``.

    Only a unique context can contain a unique window, so ranks without one are skipped.
    """
    candidate_ranks = scratch.store(
        contexts.where("weight = 1").select("rank").distinct()
    )
    windows = (
        contexts.join(candidate_ranks.hashed, "rank", "left_semi")
        .hint("rebalance", "rank")
        .withColumn(
            "alignment",
            expr(f"explode(sequence(0, length(flanks) - {context_length}))"),
        )
        .groupBy(
            "rank",
            expr(
                f"xxhash64(lead - alignment, substring(flanks, alignment + 1, {context_length}))"
            ),
        )
        .agg(
            F.sum("weight").alias("weight"),
            *(F.min(c).alias(c) for c in ("excerpt", "position", "alignment")),
        )
    )
    return (
        windows.where("weight = 1")
        .groupBy("excerpt", "position")
        .agg(collect_list("alignment").alias("unique"))
    )


def _merged(spans: DataFrame, group_col: str) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted ``spans`` array per group."""
    bounds = (
        sort_array(collect_list(name)).alias(f"{name}s") for name in ("start", "end")
    )
    starts = "filter(starts, (start, i) -> i = 0 OR start > ends[i - 1])"
    ends = "filter(ends, (end, i) -> i = size(ends) - 1 OR end < starts[i + 1])"
    merged_spans = f"zip_with({starts}, {ends}, (start, end) -> named_struct('start', start, 'end', end)) AS spans"
    return spans.groupBy(group_col).agg(*bounds).selectExpr(group_col, merged_spans)


def _remove_spans(df: DataFrame) -> DataFrame:
    gap_starts = "concat(array(0L), spans.end)"
    gap_ends = "concat(spans.start, array(length(bytes)))"
    # array_join only accepts strings. The casts are safe because neither one validates the bytes.
    gaps = f"zip_with({gap_starts}, {gap_ends}, (start, end) -> string(substring(bytes, start + 1, end - start)))"
    texts = with_expressions(
        df,
        {
            "bytes": "binary(coalesce(given_text, ''))",
            "spans": "coalesce(spans, array())",
        },
    )
    return texts.withColumn("kept", expr(f"binary(array_join({gaps}, ''))"))
