"""Detect documents that contain benchmark items, even reordered or with insertions, using greedy string tiling.

A seed is a word n-gram of the minimum tile length. Documents and items are joined on their seeds, after a size-capped
Bloom filter drops almost all corpus seeds ahead of the shuffle. Shared seeds give an upper bound on tile coverage,
so only pairs that may reach the threshold are tiled, with no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from parcelwise.llm import arrays
from parcelwise.llm.arrays import RaggedArray
from parcelwise.llm.documents import (
    select_keyed_texts,
    restore_input_columns,
    join_document_results,
)
from parcelwise.llm.tiling import Tile, greedy_string_tiling
from parcelwise.operators.columns import with_expressions
from parcelwise.sources.scratch import ScratchDirectory, StoredTable

_MAX_FILTER_BITS = 2**28
_FILTER_BITS_PER_SEED = 64
_PROBE_SHIFTS = (0, 18, 36)
_MAX_ITEMS_PER_ROW = 4096
_TEMPLATE_FREQUENCY_THRESHOLD = 8
_TILES_SCHEMA = "array<struct<item_start: long, text_start: long, length: long>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    min_tile_words: int = 4,
    verbatim_words: int = 13,
) -> DataFrame:
    """Flag documents that contain an item from ``benchmark``, a table with ``item_id`` and ``text`` columns.

    An item matches if tiles of at least ``min_tile_words`` words cover at least ``min_coverage`` of its words, or if
    a single tile has at least ``verbatim_words`` words. Words are case-insensitive runs of letters and digits. Adds
    ``contaminated``, ``n_items`` (the number of matching items), and the ``item_id``, ``coverage`` and ``tiles``
    (measured in words) of the match with the highest coverage. For a clean document, the last three are null, 0 and
    empty. Ties are broken by the smallest ``item_id``.

    Null text is treated as empty, and items shorter than ``min_tile_words`` never match. Items with the same word
    sequence are deduplicated. Texts are never truncated, duplicate rows get the same result, and ids may be null.
    """
    if not 0 < min_coverage <= 1 or min_tile_words < 1:
        raise ValueError(
            "min_coverage must be above 0 and at most 1, and min_tile_words positive"
        )
    texts = select_keyed_texts(docs).select("key", "text")
    with ScratchDirectory(docs.sparkSession) as scratch:
        items = scratch.store(_prepare_benchmark_items(benchmark, min_tile_words))
        seeds = scratch.store(
            _select_join_seeds(items.rows, min_coverage, min_tile_words, verbatim_words)
        )

        shared_seeds = _find_candidate_seeds(
            texts, _SeedBloomFilter.of(seeds), min_tile_words
        ).join(seeds.lookup, "seed")
        pairs = shared_seeds.groupBy("key", "item", "size", "assumed").agg(
            expr("assumed + sum(covers) AS reach")
        )
        candidate_pairs = pairs.where(
            f"reach / size >= {min_coverage} OR reach >= {verbatim_words}"
        )
        salt = pmod(xxhash64("item"), lit(items.count // _MAX_ITEMS_PER_ROW + 1))
        by_text = candidate_pairs.join(items.lookup, "item").groupBy(
            "key", salt.alias("lane")
        )
        candidates = scratch.store(
            by_text.agg(collect_list(struct("item", "words")).alias("items"))
        )

        tiled = _tile_candidates(
            texts.join(candidates.lookup, "key").dropDuplicates(["key", "lane"]),
            min_tile_words,
        )
        matches = tiled.where(
            f"coverage >= {min_coverage} OR array_max(tiles.length) >= {verbatim_words}"
        )
        sort_key = struct(
            -col("coverage"), isnull("item_id"), "item_id", "tiles", "coverage"
        )
        by_key = matches.join(items.lookup.select("item", "item_id"), "item").groupBy(
            "key"
        )
        results = scratch.keep(
            by_key.agg(count("*").alias("n_items"), F.min(sort_key).alias("best"))
        )
    result_exprs = {
        "contaminated": "best IS NOT NULL",
        "n_items": "coalesce(n_items, 0)",
        "item_id": "best.item_id",
        "coverage": "coalesce(best.coverage, 0)",
        "tiles": "coalesce(best.tiles, array())",
    }
    return restore_input_columns(
        with_expressions(join_document_results(docs, results.lookup), result_exprs),
        *result_exprs,
    )


@dataclass(frozen=True)
class _SeedBloomFilter:
    """A Bloom filter over benchmark seeds. Reaching the size cap only sends more false positives to the join."""

    cells: np.ndarray

    @classmethod
    def of(cls, seeds: StoredTable) -> _SeedBloomFilter:
        num_bits = min(
            2 ** math.ceil(math.log2(_FILTER_BITS_PER_SEED * max(seeds.count, 1))),
            _MAX_FILTER_BITS,
        )
        probe_exprs = ", ".join(
            f"shiftright(seed, {shift}) & {num_bits - 1}" for shift in _PROBE_SHIFTS
        )
        bits_by_cell = seeds.rows.selectExpr(
            f"explode(array({probe_exprs})) AS bit"
        ).groupBy(expr("bit DIV 64 AS cell"))
        nonzero_cells = bits_by_cell.agg(
            expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
        ).toArrow()
        cells = np.zeros(num_bits // 64, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(cells)

    def passing(self, seeds: RaggedArray) -> RaggedArray:
        for shift in _PROBE_SHIFTS:
            bit_indices = seeds.values.view(np.int64) >> shift & (
                64 * len(self.cells) - 1
            )
            seeds = seeds.where(
                (self.cells[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(bool)
            )
        return seeds


def _hash_normalized_words(texts: pa.Array) -> RaggedArray:
    # After replacing non-ASCII separators with spaces, every remaining non-ASCII byte is part of a word.
    normalized = arrays.ragged_from_strings(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " ")
    )
    data = normalized.values
    in_word = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    return arrays.hash_words(normalized, in_word)


def _prepare_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Deduplicate benchmark items and return each with a surrogate key ``item`` and hashed ``words`` and ``seeds``."""

    @arrow_udf("words array<long>, seeds array<long>")
    def tokenize(texts: pa.Array) -> pa.Array:
        words = _hash_normalized_words(texts)
        columns = [words.to_arrow(), arrays.hash_ngrams(words, seed_words).to_arrow()]
        return pa.StructArray.from_arrays(columns, ["words", "seeds"])

    by_content = benchmark.select(
        "item_id", tokenize(coalesce("text", lit(""))).alias("content")
    ).groupBy("content")
    distinct_items = by_content.agg(F.min("item_id").alias("item_id"))
    return distinct_items.select(
        monotonically_increasing_id().alias("item"), "item_id", "content.*"
    )


def _select_join_seeds(
    items: DataFrame, min_coverage: float, seed_words: int, verbatim_words: int
) -> DataFrame:
    """Select the seeds to use as join keys, each with an upper bound on the number of item words it ``covers``.

    Many items may share a template, such as "which of the following is", and would join to every document that
    contains it. Template seeds are dropped and ``assumed`` to match, unless the item could match on them alone.
    """
    item_seeds = items.selectExpr(
        "item", "size(words) AS size", "posexplode(seeds) AS (place, seed)"
    )
    ordered_window = "OVER (PARTITION BY item ORDER BY place)"
    item_window = "OVER (PARTITION BY item)"
    flagged_seeds = item_seeds.join(
        item_seeds.groupBy("seed").agg(
            expr(f"count(*) >= {_TEMPLATE_FREQUENCY_THRESHOLD} AS stock")
        ),
        "seed",
    )
    added_words = f"IF(stock, least({seed_words}, place - lag(IF(stock, place, NULL)) IGNORE NULLS {ordered_window}), 0)"
    run_length = f"place - coalesce(max(IF(stock, NULL, place)) {ordered_window}, -1) + {seed_words - 1}"
    template_stats = {
        "assumed": f"sum(added) {item_window}",
        "longest": f"max(run) {item_window}",
    }
    seeds_with_stats = with_expressions(
        with_expressions(flagged_seeds, {"added": added_words, "run": run_length}),
        template_stats,
    )
    can_skip_template = (
        f"assumed / size < {min_coverage} AND longest < {verbatim_words}"
    )
    join_seeds = seeds_with_stats.where(f"NOT (stock AND {can_skip_template})")
    by_seed = join_seeds.groupBy(
        "item", "size", expr(f"IF({can_skip_template}, assumed, 0) AS assumed"), "seed"
    )
    return by_seed.agg(expr(f"{seed_words} * count(*) AS covers"))


def _find_candidate_seeds(
    texts: DataFrame, seed_filter: _SeedBloomFilter, seed_words: int
) -> DataFrame:
    """Return each text's distinct seeds that pass the Bloom filter."""

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            seeds = seed_filter.passing(
                arrays.hash_ngrams(_hash_normalized_words(batch["text"]), seed_words)
            ).distinct()
            keys = batch["key"].take(np.repeat(np.arange(len(batch)), seeds.lengths))
            yield pa.record_batch({"key": keys, "seed": seeds.values.view(np.int64)})

    return texts.mapInArrow(
        extract_seeds, f"{texts.select('key').schema.toDDL()}, seed long"
    )


def _tile_candidates(candidates: DataFrame, min_length: int) -> DataFrame:
    """Run greedy string tiling on each ``text`` against each of its candidate ``items``."""

    @arrow_udf(f"array<struct<item: long, coverage: double, tiles: {_TILES_SCHEMA}>>")
    def compute_tiles(texts: pa.Array, item_lists: pa.Array) -> pa.Array:
        results = []
        for batch in arrays.slice_text_batches(
            [pa.record_batch({"text": texts, "items": item_lists})]
        ):
            for words, items in zip(
                _hash_normalized_words(batch["text"]).rows(), batch["items"]
            ):
                results.append(
                    [_tile_pair(item, words, min_length) for item in items.as_py()]
                )
        tiles_type = pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int64())))
        return pa.array(
            results,
            pa.list_(
                pa.struct(
                    {"item": pa.int64(), "coverage": pa.float64(), "tiles": tiles_type}
                )
            ),
        )

    return candidates.select("key", inline(compute_tiles("text", "items")))


def _tile_pair(
    item: dict, words: np.ndarray, min_length: int
) -> tuple[int, float, list[Tile]]:
    """Tile one text against one item and return the item's key, coverage and tiles.

    Only spans made up of the item's words are searched. One extra word is kept after each span as a separator.
    """
    words = words.view(np.int64)
    in_item = np.isin(words, item["words"]).astype(np.int32)
    is_run_start = (
        np.convolve(in_item, np.ones(min_length, np.int32), "valid") == min_length
    )
    positions = np.flatnonzero(
        np.convolve(is_run_start, np.ones(min_length + 1, bool))[: len(words)]
    )
    tiles = greedy_string_tiling(item["words"], words[positions].tolist(), min_length)
    tiles = [
        tile._replace(text_start=int(positions[tile.text_start])) for tile in tiles
    ]
    return item["item"], sum(tile.length for tile in tiles) / len(item["words"]), tiles
