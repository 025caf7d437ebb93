"""Boilerplate line removal, using an LSM-style index of line hashes stored as sorted runs.

Each batch is anti-joined against the existing runs with a sort-merge join to skip known boilerplate lines. The
remaining line counts are written as a new level-0 run. When a level reaches ``fan_in`` runs, they are compacted into
one run on the next level, which keeps the run count low and rewrites each hash once per level. All runs share the
same bucketing, so neither joins nor compaction shuffle them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    collect_set,
    count,
    lit,
    md5,
    pmod,
    posexplode,
    sort_array,
    split,
    transform,
    unhex,
    when,
)

from parcelwise.fitted import Fitted
from parcelwise.llm.documents import (
    WHITESPACE,
    ascii_lower,
    select_keyed_texts,
    spread,
    restore_input_columns,
    join_document_results,
)
from parcelwise.operators.columns import with_expressions
from parcelwise.session import overriding, get_shuffle_partitions
from parcelwise.sources.buckets import Bucketing
from parcelwise.sources.files import Folder
from parcelwise.sources.scratch import ScratchDirectory

_RUN_SCHEMA = "hash binary, documents long"
# Lets a sort-merge join reuse a run's existing sort order instead of sorting it again.
_SORTED_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


@dataclass(frozen=True)
class LineRuns(Fitted):
    """Persisted index state: settings, processed batch names, and each run's level keyed by folder name."""

    min_documents: int
    buckets: int
    batches: list[str]
    levels: dict[str, int]


class LineIndex:
    """An index of each line's document frequency, persisted under ``path`` and reopened from there.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z. A normalized line is boilerplate once it
    appears in ``min_documents`` documents, unless it is empty. Rows in a batch with the same id and text count as
    one document. ``buckets`` defaults to the session's shuffle partitions and is fixed when the index is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_documents: int = 10,
        fan_in: int = 3,
        buckets: int | None = None,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._fan_in = fan_in
        initial_state = LineRuns(
            min_documents, buckets or get_shuffle_partitions(spark), [], {}
        )
        self.state = LineRuns.load_or_fit(
            spark, f"{self._folder.path}/state", lambda: initial_state
        )
        if self.state.min_documents != min_documents:
            raise ValueError(
                f"the index at {path} was built for min_documents={self.state.min_documents}"
            )
        self._layout = Bucketing("hash", self.state.buckets)
        self._written: set[str] = set()

    def add(self, docs: DataFrame, batch_name: str) -> None:
        """Index a batch's lines. Batch names already processed are skipped, so an interrupted load is safe to retry."""
        self.add_hashed(hash_lines(docs), batch_name)

    def add_hashed(self, line_hashes: DataFrame, batch_name: str) -> None:
        """Like ``add``, but takes the batch's precomputed ``hash_lines`` output."""
        if batch_name in self.state.batches:
            return
        # Deduplicate as hex strings: array_distinct uses a hash set for strings but pairwise comparison for binary.
        distinct_hashes = "transform(array_distinct(transform(hashes, hash -> hex(hash))), digits -> unhex(digits))"
        lines = line_hashes.dropDuplicates(["key"]).selectExpr(
            f"explode({distinct_hashes}) AS hash"
        )
        counts = self._layout.align(
            lines.dropna().groupBy("hash").agg(count("*").alias("documents"))
        )
        for run in self.state.levels:
            known_boilerplate = self._read(run).where(
                col("documents") >= self.state.min_documents
            )
            counts = counts.join(known_boilerplate.hint("merge"), "hash", "left_anti")
        self._commit(
            batches=[*self.state.batches, batch_name],
            levels={**self.state.levels, self._write(counts): 0},
        )
        self._compact(0)

    def boilerplate(self) -> DataFrame:
        """Return the ``hash`` of every line found in at least ``min_documents`` documents across indexed batches."""
        merged = self._merge(list(self.state.levels))
        return merged.where(col("documents") >= self.state.min_documents).select("hash")

    def strip(self, docs: DataFrame, line_hashes: DataFrame | None = None) -> DataFrame:
        """Remove boilerplate lines from ``text``, and add ``n_lines`` (before removal) and ``n_dropped``.

        A null or empty text counts as one empty line. Pass ``line_hashes`` to reuse existing ``hash_lines`` output.
        """
        line_hashes = hash_lines(docs) if line_hashes is None else line_hashes
        lines = line_hashes.select(
            "key", posexplode("hashes").alias("line", "hash")
        ).where("hash IS NOT NULL")
        with ScratchDirectory(self._spark) as scratch:
            dropped_lines = lines.join(
                scratch.store(self.boilerplate()).lookup, "hash", "left_semi"
            )
            dropped_by_doc = scratch.keep(
                dropped_lines.groupBy("key").agg(
                    sort_array(collect_set("line")).alias("dropped")
                )
            )
        joined = join_document_results(spread(docs), dropped_by_doc.hashed)
        line_exprs = {
            "lines": r"split(coalesce(given_text, ''), '\n')",
            "dropped": "coalesce(dropped, array())",
        }
        lower_bounds = "concat(array(-1), dropped)"
        upper_bounds = "concat(dropped, array(size(lines)))"
        retained_lines = f"flatten(zip_with({lower_bounds}, {upper_bounds}, (after, before) -> slice(lines, after + 2, before - after - 1)))"
        output_exprs = {
            "text": rf"array_join({retained_lines}, '\n')",
            "n_lines": "bigint(size(lines))",
            "n_dropped": "bigint(size(dropped))",
        }
        return restore_input_columns(
            with_expressions(with_expressions(joined, line_exprs), output_exprs),
            *output_exprs,
        )

    def _compact(self, level: int) -> None:
        runs = [
            run for run, run_level in self.state.levels.items() if run_level == level
        ]
        if len(runs) < self._fan_in:
            return
        other_runs = {
            run: run_level
            for run, run_level in self.state.levels.items()
            if run_level != level
        }
        self._commit(levels={**other_runs, self._write(self._merge(runs)): level + 1})
        for run in self._written.intersection(runs):
            self._folder.remove(run)
        self._compact(level + 1)

    def _merge(self, runs: list[str]) -> DataFrame:
        if not runs:
            return self._spark.createDataFrame([], _RUN_SCHEMA)
        return (
            self._read(*runs).groupBy("hash").agg(F.sum("documents").alias("documents"))
        )

    def _read(self, *runs: str) -> DataFrame:
        return self._layout.read(
            self._spark, f"{self._folder.path}/{{{','.join(runs)}}}", _RUN_SCHEMA
        )

    def _write(self, counts: DataFrame) -> str:
        run = f"run-{uuid.uuid4().hex}"
        with overriding(self._spark, _SORTED_SCAN_CONF):
            self._layout.write(counts, f"{self._folder.path}/{run}")
        self._written.add(run)
        return run

    def _commit(self, **changes) -> None:
        self.state = replace(self.state, **changes).save(
            self._spark, f"{self._folder.path}/state"
        )


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return each document's ``key`` and the 128-bit ``hashes`` of its normalized lines (null for blank lines)."""

    def hash_line(line: Column) -> Column:
        trimmed = btrim(line, lit(WHITESPACE))
        return when(trimmed != "", unhex(md5(ascii_lower(trimmed))))

    return select_keyed_texts(docs).select(
        "key", transform(split("text", "\n"), hash_line).alias("hashes")
    )


def remove_frequent_lines(
    docs: DataFrame, min_documents: int = 10, batches: int = 4
) -> DataFrame:
    """Remove lines that appear in at least ``min_documents`` of the input documents.

    The corpus is loaded into a new ``LineIndex`` in ``batches`` batches, then stripped as a whole; see
    ``LineIndex.strip``. The batch count does not affect the result. Texts are never truncated, and ids may be null.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        batched = hash_lines(docs).withColumn(
            "batch", pmod(F.hash("key"), lit(batches))
        )
        line_hashes = scratch.store(batched, partition_by=["batch"]).rows
        index = LineIndex(docs.sparkSession, scratch.new_folder(), min_documents)
        for batch in range(batches):
            index.add_hashed(line_hashes.where(col("batch") == batch), f"part-{batch}")
        return index.strip(docs, line_hashes)
