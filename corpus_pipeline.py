"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py SOURCE_FOLDER OUTPUT_FOLDER

Each stage takes the Spark session, the previous stage's output and the source table directory. All stages except
the last preserve their input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from parcelwise.llm.decontamination import find_contamination
from parcelwise.llm.documents import restore_input_columns, prefix_input_columns
from parcelwise.llm.jaccard_join import drop_near_duplicates
from parcelwise.llm.jobs import read_corpus_table
from parcelwise.llm.line_dedup import remove_frequent_lines
from parcelwise.llm.packing import pack_sequences, with_steps
from parcelwise.llm.quality_rules import QualityRules
from parcelwise.llm.tokenization import Vocabulary
from parcelwise.session import build_session
from parcelwise.sources.scratch import ScratchDirectory


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    evaluated_df = QualityRules().judge(
        prefix_input_columns(docs, "doc_id", "text", "lang", "source")
    )
    return restore_input_columns(evaluated_df.where("kept"))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in at least ten documents, update ``n_chars``, and drop documents left blank.

    Documents with no removed lines pass through unchanged, even if their text is null or empty.
    """
    stripped_df = remove_frequent_lines(
        prefix_input_columns(docs, "doc_id", "text"), min_documents=10
    )
    is_unchanged = col("n_dropped") == 0
    updates = {
        name: when(is_unchanged, col(name)).otherwise(value)
        for name, value in {
            "given_text": col("text"),
            "given_n_chars": length("text"),
        }.items()
        if name in stripped_df.columns
    }
    return restore_input_columns(
        stripped_df.where(is_unchanged | col("text").rlike(r"\S")).withColumns(updates)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with each group's smallest id. Blank texts are not grouped."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null texts, empty texts and clean duplicate rows are kept."""
    flagged_df = find_contamination(
        prefix_input_columns(docs, "doc_id", "text"),
        read_corpus_table(spark, sf_dir, "benchmark"),
    )
    return restore_input_columns(flagged_df.where("NOT contaminated"))


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into pieces with token ids, checksum, sequence and training step. Null text counts as empty."""
    return with_steps(
        pack_sequences(docs, Vocabulary.from_file()).withColumn(
            "ids_crc32", crc32("ids")
        )
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each intermediate result as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    *filters, (_, pack) = STAGES
    with ScratchDirectory(spark) as scratch:
        previous_tables = []
        for _, stage in filters:
            stage_table = scratch.store(stage(spark, docs, sf_dir))
            scratch.release(*previous_tables)
            docs, previous_tables = stage_table.rows, [stage_table]
        # Packing materializes its own output, so the result stays valid after the scratch directory is cleaned up.
        return pack(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
