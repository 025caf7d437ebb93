from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from parcelwise.llm import jobs
from parcelwise.llm.arrays import RaggedArray
from parcelwise.llm.attention import GatedAttention
from parcelwise.llm.passages import encode_passages
from parcelwise.llm.quality_classifier import QualityModel
from tests.helpers import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    is_held_out,
    random_text,
    read_sample_table,
)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = GatedAttention.initial(features=3, hidden=4, attention=2)
    params = rng.normal(size=len(network.to_vector()))
    bags = RaggedArray(rng.normal(size=(9, 3)), np.array([0, 1, 5, 9]))
    labels = np.array([1, 0, 0.5])

    def compute_loss(vector):
        return network.from_vector(vector).loss_and_gradient(bags, labels)[0]

    numerical_gradient = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    assert network.from_vector(params).loss_and_gradient(bags, labels)[
        1
    ].to_vector() == pytest.approx(numerical_gradient, abs=1e-7)


def test_passage_encoding_is_independent_of_other_texts_in_batch():
    texts = (
        [text or "" for text in EDGE_CASE_TEXTS]
        + [random_text(random.Random(2), 25)] * 2
        + [""]
    )
    encoded_batch = encode_passages(pa.array(texts), 10)
    assert encoded_batch.lengths[-3:].tolist() == [3, 3, 1]
    for text, bag in zip(texts, encoded_batch.rows()):
        assert np.array_equal(bag, encode_passages(pa.array([text]), 10).values)


def test_attention_locates_corrupted_passage_using_only_document_labels(
    spark, tmp_path
):
    # Every other synthetic document has one deliberately corrupted passage.
    rng = random.Random(3)
    texts = []
    corrupted_indices = []
    for doc_id in range(300):
        passages = [random_text(rng, 20) for _ in range(rng.randrange(5, 30))]
        corrupted_indices.append(rng.randrange(len(passages)))
        if doc_id % 2 == 0:
            passages[corrupted_indices[-1]] = random_text(rng, 20, "ab#$%")
        texts.append(" ".join(passages))
    docs = make_documents(spark, texts)
    labels = make_df(spark, doc_id=range(200), label=[0, 1] * 100)
    QualityModel.fit(docs, labels, passage_words=20).save(spark, tmp_path)
    predictions = (
        QualityModel.load(spark, tmp_path)
        .transform(docs.where("doc_id >= 200"))
        .collect()
    )
    assert all((row.score > 0.5) == row.doc_id % 2 for row in predictions)
    assert all(
        np.argmax(row.attention) == corrupted_indices[row.doc_id]
        for row in predictions
        if row.doc_id % 2 == 0
    )


def test_null_and_conflicting_labels_produce_neutral_scores(spark):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    labels = make_df(spark, doc_id=[None, 1, 5, 5, 99], label=[1, None, 0, 1, 1])
    for training_labels in (labels, labels.limit(0)):
        assert {
            row.score
            for row in QualityModel.fit(docs, training_labels).transform(docs).collect()
        } == {0.5}


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, source_dir, tmp_path
):
    labels = read_sample_table(source_dir, "labels")
    flipped_labels = [
        row | {"quality": 1 - row["quality"]} if is_held_out(row["doc_id"]) else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{source_dir}/documents.parquet")
    predictions = {
        row.doc_id: row for row in jobs.quality_scores(spark, source_dir).collect()
    }
    flipped_label_predictions = jobs.quality_scores(spark, tmp_path).collect()
    assert all(
        row.score == pytest.approx(predictions[row.doc_id].score)
        for row in flipped_label_predictions
    )
    held_out = [row for row in labels if is_held_out(row["doc_id"])]
    assert (
        np.mean(
            [predictions[row["doc_id"]].predicted == row["quality"] for row in held_out]
        )
        > 0.96
    )
