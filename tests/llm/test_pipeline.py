from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from parcelwise.llm.tokenization import Vocabulary
from tests.helpers import make_df, rows
from tests.llm.corpora import make_documents, apply_random_edits, random_text

# Synthetic documents, including deliberately corrupted ones that a specific stage should reject.
RNG = random.Random(1)
ITEM = random_text(RNG, 30)
FOOTER = "All rights reserved"
NOTICE = random_text(RNG, 60)
CLEAN_TEXTS = [random_text(RNG, 150) for _ in range(40)] + [random_text(RNG, 20_000)]
REJECTED_TEXTS_BY_STAGE = {
    "quality_rules": [
        None,
        "",
        "too short",
        "spam " * 100,
        random_text(RNG, 150).replace(" ", "### "),
    ],
    "line_dedup": [NOTICE] * 10,
    "jaccard_join": [CLEAN_TEXTS[20], apply_random_edits(RNG, CLEAN_TEXTS[21], 2)],
    "decontamination": [f"{random_text(RNG, 80)} {ITEM} {random_text(RNG, 80)}"],
}
TEXTS = (
    [f"{text}\n{FOOTER}" for text in CLEAN_TEXTS[:10]]
    + CLEAN_TEXTS[10:]
    + [text for rejected in REJECTED_TEXTS_BY_STAGE.values() for text in rejected]
)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("corpus")
    docs = make_documents(spark, TEXTS).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(str(directory / "documents.parquet"))
    make_df(spark, item_id=[1], text=[ITEM]).write.parquet(
        str(directory / "benchmark.parquet")
    )
    return str(directory)


def test_each_stage_drops_only_expected_documents(spark, corpus_dir, tmp_path):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, corpus_dir).write.parquet(str(tmp_path / name))
        output_docs = spark.read.parquet(str(tmp_path / name))
        assert output_docs.dtypes == docs.dtypes
        assert [
            row[1]
            for row in rows(docs.join(output_docs, "doc_id", "left_anti"), "doc_id")
        ] == REJECTED_TEXTS_BY_STAGE[name]
        docs = output_docs
    assert rows(docs.orderBy("doc_id").select("text", "n_chars")) == [
        (text, len(text)) for text in CLEAN_TEXTS
    ]


def test_packed_token_ids_decode_to_clean_documents(spark, corpus_dir):
    pieces = corpus_pipeline.run(spark, corpus_dir).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_str(Vocabulary.from_file().definition)
    token_ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4")
    assert tokenizer.decode(token_ids.tolist()) == "".join(
        text + tokenizer.decode([0]) for text in CLEAN_TEXTS
    )


@pytest.mark.parametrize(
    ("name", "surviving"),
    [
        ("quality_rules", 3),
        ("line_dedup", 5),
        ("jaccard_join", 4),
        ("decontamination", 5),
        ("packing", 5),
    ],
)
def test_stages_handle_nulls_duplicates_column_collisions_and_empty_input(
    spark, corpus_dir, name, surviving
):
    stage = dict(corpus_pipeline.STAGES)[name]
    colliding_columns = dict.fromkeys(
        ("row", "key", "kept", "n_dropped", "contaminated", "step"), lit("mine")
    )
    texts = [CLEAN_TEXTS[0], CLEAN_TEXTS[0], CLEAN_TEXTS[-1], None, ""]
    doc_ids = [1, 1, None, 2, 3]
    docs = make_documents(spark, texts, doc_ids, lang=None, source=None).withColumns(
        colliding_columns
    )
    result = stage(spark, docs, corpus_dir)
    if name == "packing":
        assert result.where("start = 0").count() == surviving
    else:
        assert result.columns == docs.columns
        assert len(output_rows := rows(result)) == surviving and set(
            output_rows
        ) <= set(rows(docs))
    assert stage(spark, docs.limit(0), corpus_dir).isEmpty()
