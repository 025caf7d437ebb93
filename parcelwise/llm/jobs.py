"""Jobs ``(spark, source_dir) -> DataFrame`` that run the corpus operators on full tables with production settings.

Jobs return counts and digests instead of full text, so that runs can be
audited and compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    crc32,
    expr,
    length,
    sha2,
    size,
    sort_array,
    struct,
)

from parcelwise.llm.chat_windows import ChatFormat, parse_windows
from parcelwise.llm.decontamination import find_contamination
from parcelwise.llm.jaccard_join import similarity_components
from parcelwise.llm.language_id import LanguageModel
from parcelwise.llm.line_dedup import remove_frequent_lines
from parcelwise.llm.packing import pack_sequences, with_steps
from parcelwise.llm.quality_classifier import QualityModel
from parcelwise.llm.quality_rules import QualityRules
from parcelwise.llm.suffix_dedup import remove_repeated_substrings
from parcelwise.llm.tokenization import Vocabulary
from parcelwise.llm.training import is_held_out
from parcelwise.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, source_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(table_path(source_dir, table))


def similar_documents(
    spark: SparkSession, source_dir: str, shingle_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Group near-duplicate documents into connected components and count each document's links."""
    components = similarity_components(
        read_corpus_table(spark, source_dir), shingle_words, threshold
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 20% holdout set."""
    docs = read_corpus_table(spark, source_dir)
    model = LanguageModel.fit(docs.where(~is_held_out()))
    return model.transform(docs).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(
    spark: SparkSession, source_dir: str, min_coverage: float = 0.5
) -> DataFrame:
    """Check each document for benchmark contamination and report the matching item with the highest coverage."""
    docs = read_corpus_table(spark, source_dir)
    benchmark = read_corpus_table(spark, source_dir, "benchmark")
    results = find_contamination(docs, benchmark, min_coverage)
    return results.select(
        "doc_id",
        "contaminated",
        "coverage",
        "item_id",
        "n_items",
        size("tiles").alias("n_tiles"),
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate each document against the base quality rules and the thresholds for its language and source."""
    results = QualityRules().judge(read_corpus_table(spark, source_dir))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_signals = array_join("failed_signals", ",").alias("failed_signals")
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", failed_signals
    )


def boilerplate_lines(
    spark: SparkSession, source_dir: str, min_documents: int = 10
) -> DataFrame:
    """Remove lines shared by many documents, and report line counts and a digest of each cleaned text."""
    cleaned_docs = remove_frequent_lines(
        read_corpus_table(spark, source_dir), min_documents
    )
    return cleaned_docs.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def quality_scores(
    spark: SparkSession, source_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 20% holdout set."""
    docs = read_corpus_table(spark, source_dir)
    labels = read_corpus_table(spark, source_dir, "labels")
    model = QualityModel.fit(
        docs,
        labels.where(~is_held_out()).select("doc_id", col("quality").alias("label")),
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return model.transform(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def repeated_passages(
    spark: SparkSession, source_dir: str, min_bytes: int = 400
) -> DataFrame:
    """Remove long substrings duplicated in the corpus, and report removal counts and a digest of each cleaned text."""
    return remove_repeated_substrings(
        read_corpus_table(spark, source_dir), min_bytes
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into balanced training steps, and report the placement of each chunk."""
    chunks = pack_sequences(
        read_corpus_table(spark, source_dir), Vocabulary.from_file(tokenizer_file)
    )
    checksum = crc32("ids").alias("ids_crc32")
    digests = chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
    )
    return with_steps(digests)


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format conversations into windows, parse them back, and hash each conversation's turns and loss text.

    Each digest covers a whole conversation, so unlike formatting, this audit requires each one to fit in a single row.
    """
    transcript_expr = r"array_join(transform(new_turns, turn -> turn.role || '\n' || turn.text || '\n'), '') AS transcript"
    window_struct = struct("section", "window", expr(transcript_expr), "loss_text")
    reassembled = (
        parse_windows(ChatFormat().windows(conversations))
        .select(
            "conv_id",
            window_struct.alias("part"),
            size("new_turns").alias("turns"),
            length("text").alias("chars"),
        )
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list("part")).alias("parts"),
            F.sum("turns").alias("n_turns"),
            F.sum("chars").alias("formatted_chars"),
        )
    )
    return reassembled.withColumn(
        "learned", array_join("parts.loss_text", "")
    ).selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(parts.transcript, ''), 256) AS turns_sha256",
        "bigint(length(learned)) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "formatted_chars",
        "bigint(size(parts)) AS n_windows",
    )


JOBS = {
    job.__name__: job
    for job in (
        quality_verdicts,
        quality_scores,
        document_languages,
        boilerplate_lines,
        similar_documents,
        repeated_passages,
        benchmark_leaks,
        packed_pieces,
    )
}
