"""Format conversations as training windows within a token budget, using only built-in SQL functions.

Prefix sums of per-turn token counts give the size of any span of turns. Each window holds the system turn, some
history, and as many new turns as fit. Repeated turns are context only: every assistant response contributes to the
loss in exactly one window.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    length,
    lit,
    regexp_count,
    row_number,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from parcelwise.llm.chat_template import (
    ROLE_MARKERS,
    WINDOW_START,
    format_turn,
    parse_turns,
    unescape_control_strings,
)
from parcelwise.operators.ordering import add_row_numbers
from parcelwise.sources.scratch import ScratchDirectory

_SECTION_KEY = ("conv_id", "section")
_TURN_ORDER = ("turn", "role", "text")
_UNNUMBERED_TURN = 2**63 - 1
_MARKER_TOKENS = 2


def estimated_tokens(text: Column) -> Column:
    """Estimate subword tokens without a vocabulary: one per 1-4 ASCII alphanumerics or other non-space character."""
    return regexp_count(text, lit(r"[A-Za-z0-9]{1,4}|[^ ]"))


@dataclass(frozen=True)
class ChatFormat:
    """Builds windows of up to ``max_tokens`` that overlap by up to ``history_turns`` turns and ``history_tokens``.

    ``count_tokens`` maps a text column to token counts; it may also return a column of exact counts. A window
    boundary is forced every ``section_turns`` turns, so Spark can process arbitrarily long conversations in bounded
    sections. If ``learn_end_mark`` is set, the loss also covers the closing marker of each assistant response.
    """

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 1024
    learn_end_mark: bool = False
    count_tokens: Callable[[Column], Column] = estimated_tokens

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError(
                "history_turns must be at least 0 and less than section_turns"
            )

    def windows(self, conversations_df: DataFrame) -> DataFrame:
        """Build training windows from ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

        Returns one row per window, sequenced within a conversation by ``section`` and ``window``. Each has ``text``,
        ``n_tokens``, ``n_repeated`` (the number of leading context turns) and ``loss_spans`` (the ``start`` and
        ``length`` in code points of each new assistant response). Turns are never truncated: one that is too long
        for any window gets its own, flagged ``over_budget``. Only the first system turn is retained across windows.

        Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one conversation. Null turn
        numbers sort last, ties are broken by role and text, and duplicates are kept. Empty input yields no windows.
        """
        sections_df = _with_prefix_sums(
            self._in_sections(self._turns(conversations_df))
        )
        spans_df = sections_df.withColumn(
            "starts", expr(self._window_starts())
        ).selectExpr(
            *_SECTION_KEY,
            "turns",
            "system",
            "starts",
            "posexplode(starts) AS (window, span)",
        )
        return self._rendered(
            spans_df.withColumn(
                "end", expr("coalesce(get(starts, window + 1).first, size(turns))")
            )
        )

    def _turns(self, conversations_df: DataFrame) -> DataFrame:
        role = coalesce("role", lit(""))
        text = coalesce("text", lit(""))
        return conversations_df.select(
            "conv_id",
            coalesce(col("turn").cast("long"), lit(_UNNUMBERED_TURN)).alias("turn"),
            role.alias("role"),
            text.alias("text"),
            (self.count_tokens(text) + _MARKER_TOKENS).cast("long").alias("tokens"),
            expr("0L AS section"),
            expr("false AS borrowed"),
        )

    def _in_sections(self, turns_df: DataFrame) -> DataFrame:
        """Split long conversations into sections, numbering their turns with a range-partitioned sort."""
        conv_key = col("conv_id").alias("owner")
        join_cond = expr("conv_id <=> owner")
        with ScratchDirectory(turns_df.sparkSession) as scratch:
            long_convs = scratch.keep(
                turns_df.groupBy(conv_key)
                .count()
                .where(col("count") > self.section_turns)
            )
            if not long_convs.count:
                return turns_df
            numbered_df = add_row_numbers(
                turns_df.join(long_convs.lookup, join_cond, "left_semi"),
                "conv_id",
                *_TURN_ORDER,
            )
            system_turn = expr(
                "min(IF(role = 'system', struct(position, role, text, tokens), NULL)) AS system"
            )
            conv_starts = scratch.keep(
                numbered_df.groupBy(conv_key).agg(
                    F.min("position").alias("first"), system_turn
                )
            )

        section, offset = (
            expr(f"(position - first) {operator} {self.section_turns}")
            for operator in ("DIV", "%")
        )
        sectioned_df = numbered_df.join(conv_starts.lookup, join_cond).withColumn(
            "section", section
        )
        # Copy the immediately preceding turns and the system turn into each section as context.
        history_df = sectioned_df.where(
            offset >= self.section_turns - self.history_turns
        ).where("NOT position <=> system.position")
        system_df = sectioned_df.where(offset == 0).where("position > system.position")
        return (
            turns_df.join(long_convs.lookup, join_cond, "left_anti")
            .union(
                sectioned_df.selectExpr(
                    "conv_id", "position", "role", "text", "tokens", "section", "false"
                )
            )
            .union(
                history_df.selectExpr(
                    "conv_id",
                    "position",
                    "role",
                    "text",
                    "tokens",
                    "section + 1",
                    "true",
                )
            )
            .union(system_df.selectExpr("conv_id", "system.*", "section", "true"))
        )

    def _window_starts(self) -> str:
        """Return SQL for a section's window starts: each one's ``first`` new turn and ``context`` start index."""
        history_fits = (
            f"turns[this].before - turns[context].before <= {self.history_tokens}"
        )
        context_fits = f"context = this OR {history_fits} AND {_window_tokens_sql('context', 'this')} <= {self.max_tokens}"
        context = f"filter(sequence(greatest(0, this - {self.history_turns}), this), context -> {context_fits})[0]"
        fits = f"size(found) > 0 AND {_window_tokens_sql('element_at(found, -1).context', 'this')} <= {self.max_tokens}"
        return f"""aggregate(
            filter(turns, turn -> NOT turn.borrowed).place,
            CAST(array() AS array<struct<context: int, first: int>>),
            (found, this) -> IF({fits}, found, array_append(found, named_struct('context', {context}, 'first', this)))
        )"""

    def _rendered(self, spans_df: DataFrame) -> DataFrame:
        opening_len, closing_len = (len(marker) for marker in ROLE_MARKERS["assistant"])
        excluded_len = opening_len + (0 if self.learn_end_mark else closing_len)
        system_prefix = expr("IF(system < span.context, turns[system].marked, '')")
        loss_span = f"""named_struct(
            'start', length(head) + turn.chars_before - turns[span.context].chars_before + {opening_len},
            'length', bigint(length(turn.marked) - {excluded_len})
        )"""
        new_responses = "filter(slice(turns, span.first + 1, end - span.first), turn -> turn.role = 'assistant')"
        windows_df = spans_df.withColumn(
            "head", concat(lit(WINDOW_START), system_prefix)
        ).selectExpr(
            *_SECTION_KEY,
            "window",
            "head || array_join(slice(turns, span.context + 1, end - span.context).marked, '') AS text",
            f"{_window_tokens_sql('span.context', 'end - 1')} AS n_tokens",
            "span.first - span.context + IF(system < span.context, 1, 0) AS n_repeated",
            f"transform({new_responses}, turn -> {loss_span}) AS loss_spans",
        )
        return windows_df.withColumn("over_budget", col("n_tokens") > self.max_tokens)


def parse_windows(windows_df: DataFrame) -> DataFrame:
    """Add ``new_turns``, parsed from each window's text, and ``loss_text``, the unescaped text of its loss spans."""
    text = col("text")
    new_turns = F.filter(parse_turns(text), lambda _, index: index >= col("n_repeated"))
    loss_texts = transform(
        "loss_spans",
        lambda span: unescape_control_strings(
            substring(text, span["start"] + 1, span["length"])
        ),
    )
    return windows_df.withColumns(
        {"new_turns": new_turns, "loss_text": array_join(loss_texts, "")}
    )


def _with_prefix_sums(turns_df: DataFrame) -> DataFrame:
    """Aggregate each section into ordered ``turns`` with token and character prefix sums, plus its ``system`` index."""
    ordered_window = Window.partitionBy(*_SECTION_KEY).orderBy(*_TURN_ORDER)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_sums = {
        "place": row_number().over(ordered_window) - 1,
        "before": F.sum("tokens").over(running_window) - col("tokens"),
        "chars_before": F.sum(length("marked")).over(running_window) - length("marked"),
    }
    cumulative_df = turns_df.withColumn(
        "marked", format_turn(col("role"), col("text"))
    ).withColumns(prefix_sums)
    return cumulative_df.groupBy(*_SECTION_KEY).agg(
        sort_array(
            collect_list(struct(*prefix_sums, "tokens", "role", "marked", "borrowed"))
        ).alias("turns"),
        F.min(when(col("role") == "system", col("place"))).alias("system"),
    )


def _window_tokens_sql(first: str, last: str) -> str:
    """Return SQL for a window's token count: start marker, retained system turn and turns ``first`` to ``last``."""
    span_tokens = f"turns[{last}].before + turns[{last}].tokens - turns[{first}].before"
    return f"(1 + IF(system < {first}, turns[system].tokens, 0) + {span_tokens})"
