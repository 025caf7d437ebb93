"""Reproducible random splits and samples based on seeded hashes, independent of row order and partitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from parcelwise.functions.expressions import as_column, number, quoted
from parcelwise.operators.columns import select_columns, with_expressions
from parcelwise.operators.ordering import add_report_row_numbers
from parcelwise.operators.quantiles import compute_order_statistics

SPLIT_COLUMN = "split_name"
TRAIN, VALIDATE, TEST = SPLITS = ("train", "validate", "test")

# Default split: 20% of all rows for test, then 30% of the remainder for validation.
SEED = 123
TEST_FRACTION = Fraction(1, 5)
VALIDATION_FRACTION = Fraction(3, 10)


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows that belong to the given splits."""
    return df.where(col(SPLIT_COLUMN).isin(*splits))


def split_by_key(
    df: DataFrame,
    key: str,
    seed: int = SEED,
    test_fraction: Fraction = TEST_FRACTION,
    validation_fraction: Fraction = VALIDATION_FRACTION,
) -> DataFrame:
    """Add ``split_name`` based on the MD5 hash of ``'<seed>:<key>'``; a null key gets a null split.

    Rows with the same key share a split, and assignments are stable as the table grows. The fractions hold in
    expectation over keys. ``validation_fraction`` applies to the remainder after the test split.
    """
    _check_split_fractions(test_fraction, validation_fraction)
    hash_prefix_sql = (
        f"substr(md5(concat('{int(seed)}:', CAST({quoted(key)} AS string))), 1, 8)"
    )
    uniform_sql = f"CAST(conv({hash_prefix_sql}, 16, 10) AS bigint) / {number(2.0**32)}"
    holdout_fraction = test_fraction + (1 - test_fraction) * validation_fraction
    # Unlike CASE, width_bucket references the hash once, so filtering on the split hashes each row only once.
    bucket_sql = f"CAST(width_bucket({uniform_sql}, {number(test_fraction)}, {number(holdout_fraction)}, 1) AS int)"
    return with_expressions(
        df,
        {SPLIT_COLUMN: f"get(array('{TEST}', '{VALIDATE}', '{TRAIN}'), {bucket_sql})"},
    )


def split_exactly(
    df: DataFrame,
    row_id: str,
    seed: int = SEED,
    test_fraction: Fraction = TEST_FRACTION,
    validation_fraction: Fraction = VALIDATION_FRACTION,
) -> DataFrame:
    """Add ``split_name`` with exact split sizes, rounded up: test first, then validation from the remainder.

    Rows are ranked by a hash of the unique ``row_id`` without a global sort: the two split boundaries
    are computed as order statistics, and every row is compared against them.
    """
    _check_split_fractions(test_fraction, validation_fraction)

    def get_boundary_ranks(row_count: int) -> tuple[int, int]:
        test_count = math.ceil(test_fraction * row_count)
        return (
            test_count - 1,
            test_count + math.ceil(validation_fraction * (row_count - test_count)) - 1,
        )

    def get_boundary_and_next_ranks(row_count: int) -> set[int]:
        return {
            rank + step
            for rank in get_boundary_ranks(row_count)
            for step in (0, 1)
            if 0 <= rank + step < row_count
        }

    hashed_df = with_expressions(df, {"_draw": _uniform(seed, quoted(row_id))})
    search = compute_order_statistics(
        hashed_df, ["_draw"], get_boundary_and_next_ranks
    )["_draw"]
    row_hash = col("_draw")
    split_label = lit(TRAIN)
    for name, rank in reversed(
        list(zip((TEST, VALIDATE), get_boundary_ranks(search.count)))
    ):
        if rank < 0:
            continue
        boundary_hash = search.found[rank]
        in_split = row_hash <= boundary_hash
        if search.found.get(rank + 1) == boundary_hash:
            # The boundary falls between rows with equal hashes, so break the tie by row id.
            preceding_count = hashed_df.where(row_hash < boundary_hash).count()
            boundary_row = (
                hashed_df.where(row_hash == boundary_hash)
                .orderBy(quoted(row_id))
                .offset(rank - preceding_count)
                .first()
            )
            in_split &= (row_hash < boundary_hash) | (
                as_column(row_id) <= boundary_row[row_id]
            )
        split_label = when(in_split, name).otherwise(split_label)
    return hashed_df.withColumn(SPLIT_COLUMN, split_label).drop("_draw")


def _check_split_fractions(*split_fractions: Fraction) -> None:
    if not all(0 < fraction < 1 for fraction in split_fractions):
        raise ValueError("a split's share must lie strictly between 0 and 1")


def draw_rows(
    df: DataFrame, size: int, seed: int = SEED, copies: str | None = None
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement and add a one-based ``draw_number``.

    The first ``m`` draws are themselves a uniform sample of ``m`` rows. Duplicate rows are counted first, unless
    ``df`` is already deduplicated with its counts in the ``copies`` column. Each copy gets an exponential arrival
    time, and the earliest are selected. Only a row's first ``size`` arrivals can be selected, so only those are
    generated, from their inter-arrival times (Renyi, 1953); further duplicates add no cost.
    """
    columns = [name for name in df.columns if name != copies]
    counts_df = (
        df.withColumnRenamed(copies, "_copies")
        if copies
        else count_occurrences(df, "_copies")
    )

    def interarrival_sql(arrival: str) -> str:
        return (
            f"-ln({_uniform(seed, '_row_hash', arrival)}) / (_copies - {arrival} + 1)"
        )

    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(
        f"{quoted(name)}, {quoted(name)} IS NULL" for name in columns
    )
    arrivals_df = counts_df.selectExpr(
        "*",
        f"xxhash64({hash_inputs}) AS _row_hash",
        f"explode(sequence(1L, least(_copies, {max(size, 1)}))) AS _arrival",
    )
    arrival_time_sql = f"IF(_arrival = 1, {interarrival_sql('1L')}, aggregate(sequence(1L, _arrival), 0D, (time, n) -> time + {interarrival_sql('n')}))"
    order_by = ["_time", "_row_hash", "_arrival"]
    sampled_df = (
        with_expressions(arrivals_df, {"_time": arrival_time_sql})
        .orderBy(*order_by)
        .limit(size)
    )
    return select_columns(
        add_report_row_numbers(sampled_df, *order_by, name="draw_number"),
        ["draw_number", *columns],
    )


def count_occurrences(
    df: DataFrame, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Count the occurrences of each distinct row, or of each distinct combination of ``columns``."""
    return df.groupBy(*map(quoted, columns or df.columns)).agg(count("*").alias(name))


def _uniform(seed: int, *inputs: str) -> str:
    """Return SQL for a seeded hash of the inputs, uniformly distributed over the open interval (0, 1)."""
    return f"((shiftrightunsigned(xxhash64({int(seed)}L, {', '.join(inputs)}), 12) + 0.5D) / {number(2.0**52)})"
