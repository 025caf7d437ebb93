"""Quality rules with adaptive thresholds per language and source, using only built-in SQL functions.

Each signal gets a quantile sketch per language and source. A document is rejected if a signal lies far outside its
group's interquartile range (IQR). Unlike a fixed percentile cutoff, this rejects nothing from a group without outliers.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    collect_list,
    create_map,
    explode,
    expr,
    greatest,
    length,
    lit,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    struct,
    try_divide,
    try_element_at,
    when,
)

from parcelwise.llm import sketches
from parcelwise.llm.documents import (
    document_key,
    spread,
    restore_input_columns,
    join_document_results,
)
from parcelwise.sources.scratch import ScratchDirectory

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
)

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class Signal:
    """A ratio of two ``COUNT_COLUMNS``, with ``least_spread`` as a lower bound on its IQR.

    The bound matters when most documents have the same value; for example, most contain no symbols.
    """

    numerator: str
    denominator: str
    least_spread: float
    low_is_bad: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator)


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.5, low_is_bad=True),
    "symbols": Signal("n_symbols", "n_words", 0.04),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.1),
    "repeated_words": Signal("n_repeat_words", "n_words", 0.1),
    "capitals": Signal("n_capitals", "word_chars", 0.06),
    "digits": Signal("n_digits", "word_chars", 0.06),
}


@dataclass(frozen=True)
class QualityRules:
    """Two base rules, plus outlier thresholds (Tukey fences) set ``width`` IQRs outside each signal's quartiles.

    A group with fewer than ``min_group_documents`` documents falls back to its language's merged sketches or, if
    those are also too small, to the whole corpus. A null language or source is treated as a regular group.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    width: float = 4.0
    min_group_documents: int = 50
    signals: Mapping[str, Signal] = field(default_factory=SIGNALS.copy)

    def judge(
        self, docs: DataFrame, previous_sketches: DataFrame | None = None
    ) -> DataFrame:
        """Evaluate the rules and add ``COUNT_COLUMNS``, ``base_failed``, ``failed_signals`` and ``kept``.

        ``docs`` must have ``lang`` and ``source`` columns. Null text has no words, so it fails the base rules. Texts
        are never truncated. A value equal to a threshold passes. Duplicate rows are each counted and get the same
        result, and ids may be null. Pass ``previous_sketches`` from ``sketch`` to include earlier loads in the thresholds.
        """
        with ScratchDirectory(docs.sparkSession) as scratch:
            counts = scratch.store(compute_text_counts(docs)).rows
            signal_sketches = self.sketch(counts)
            signal_sketches = (
                signal_sketches
                if previous_sketches is None
                else signal_sketches.unionByName(previous_sketches)
            )
            thresholds = scratch.store(self.fences(scratch.store(signal_sketches).rows))
            results = scratch.keep(
                self._verdicts(
                    counts.distinct().join(thresholds.lookup, "group", "left")
                )
            )
        joined = join_document_results(docs, results.hashed, _group_key())
        return restore_input_columns(
            joined, *COUNT_COLUMNS, "base_failed", "failed_signals", "kept"
        )

    def sketch(self, counts: DataFrame) -> DataFrame:
        """Build a quantile sketch per ``group`` and ``signal`` from ``compute_text_counts`` output.

        Texts without words have no signals.
        """
        values = create_map(
            *(
                col
                for name, signal in self.signals.items()
                for col in (lit(name), signal.value)
            )
        )
        by_signal = counts.select("group", explode(values).alias("signal", "value"))
        return sketches.sketch(by_signal, ["group", "signal"], "value")

    def fences(self, signal_sketches: DataFrame) -> DataFrame:
        """Return each ``group`` with its ``fences``: a map from signal name to ``low`` and ``high`` thresholds."""
        signal_sketches = signal_sketches.withColumn("language", struct("group.lang"))

        def estimate_quartiles(
            name: str, group_cols: list[str], min_count: int
        ) -> DataFrame:
            estimates = sketches.estimate_quantiles(
                sketches.merge(signal_sketches, group_cols),
                group_cols,
                {"q1": 0.25, "q3": 0.75},
            )
            return estimates.select(
                *group_cols,
                when(F.col("count") >= min_count, struct("q1", "q3")).alias(name),
            )

        quartiles_by_scope = (
            estimate_quartiles(
                "of_group", ["group", "language", "signal"], self.min_group_documents
            )
            .join(
                estimate_quartiles(
                    "of_language", ["language", "signal"], self.min_group_documents
                ),
                ["language", "signal"],
            )
            .join(broadcast(estimate_quartiles("of_corpus", ["signal"], 0)), "signal")
        )
        quartiles = coalesce("of_group", "of_language", "of_corpus")
        min_iqr = coalesce(
            *(
                when(F.col("signal") == name, s.least_spread)
                for name, s in self.signals.items()
            )
        )
        margin = self.width * greatest(quartiles.q3 - quartiles.q1, min_iqr)
        threshold_entry = struct(
            "signal",
            struct(
                (quartiles.q1 - margin).alias("low"),
                (quartiles.q3 + margin).alias("high"),
            ),
        )
        return quartiles_by_scope.groupBy("group").agg(
            map_from_entries(collect_list(threshold_entry)).alias("fences")
        )

    def _verdicts(self, counts_with_thresholds: DataFrame) -> DataFrame:
        def is_outlier(name: str, signal: Signal) -> Column:
            thresholds = try_element_at("fences", lit(name))
            return (signal.value > thresholds.high) | (
                lit(signal.low_is_bad) & (signal.value < thresholds.low)
            )

        failed_signals = array_compact(
            array(
                *(when(is_outlier(name, s), name) for name, s in self.signals.items())
            )
        )
        base_failed = expr(
            f"n_words < {self.min_words} OR 100 * n_repeat_words > {self.max_repeat_percent} * n_words"
        )
        evaluated = counts_with_thresholds.withColumns(
            {"base_failed": base_failed, "failed_signals": failed_signals}
        ).drop("fences")
        return evaluated.withColumn(
            "kept", expr("NOT base_failed AND size(failed_signals) = 0")
        )


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, ``group`` and ``COUNT_COLUMNS``.

    Words are separated by ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines identical to an
    earlier line, and ``n_repeat_words`` counts words covered by a word trigram that occurs more than once in the text.
    """
    text = coalesce("text", lit(""))
    tokenized = spread(docs).select(
        document_key(),
        _group_key(),
        regexp_extract_all(text, lit(f"{_WORD_CHARACTER}+"), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER)).alias(
            "lines"
        ),
        regexp_count(text, lit("[#*$%&|<>]")).alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).alias("n_capitals"),
        regexp_count(text, lit("[0-9]")).alias("n_digits"),
    )
    # Sorting makes identical trigrams adjacent. Trigrams that extend past the last word contain nulls.
    shifted = "slice(words, 3, size(words)), slice(words, 2, size(words)), words, sequence(0, size(words))"
    trigrams = f"CAST(sort_array(arrays_zip({shifted})) AS array<struct<c: string, b: string, a: string, start: int>>)"
    adjacent_matches = (
        " AND ".join(f"run.{word} <=> get(runs, i {sign} 1).{word}" for word in "bac")
        for sign in "+-"
    )
    repeated_trigrams = f"filter(runs, (run, i) -> ({' OR '.join(adjacent_matches)}) AND run.c IS NOT NULL)"
    newly_covered = (
        "transform(starts, (start, i) -> least(3, start - get(starts, i - 1)))"
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": expr(
            f"aggregate({newly_covered}, 0, (total, words) -> total + words)"
        ),
    }
    return (
        tokenized.withColumn("runs", expr(trigrams))
        .withColumn("starts", expr(f"sort_array({repeated_trigrams}.start)"))
        .withColumns(counts)
        .select("key", "group", *(F.col(name).cast("long") for name in COUNT_COLUMNS))
    )


def _group_key() -> Column:
    return struct("lang", "source").alias("group")
