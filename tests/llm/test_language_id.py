from __future__ import annotations

import random
import string

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from parcelwise.llm import jobs
from parcelwise.llm.language_id import LanguageModel
from tests.llm.corpora import (
    make_documents,
    is_held_out,
    random_text,
    read_sample_table,
)

# Synthetic languages. The first two alphabets differ by a single letter, as do the next two.
ALPHABETS = {
    "da": "abcdefgæ",
    "sv": "abcdefgä",
    "es": "mnopqrsñ",
    "pt": "mnopqrsã",
    "xx": "абвгдежз",
}


def make_corpus(spark, seed, docs_per_language, alphabets=ALPHABETS):
    rng = random.Random(seed)
    languages = list(alphabets) * docs_per_language
    return make_documents(
        spark,
        [random_text(rng, 30, alphabets[language]) for language in languages],
        lang=languages,
    )


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(make_corpus(spark, 1, 30), documents_per_side=20)


def test_distinguishes_similar_languages_within_family(spark, model):
    assert model.families == [["da", "sv"], ["es", "pt"], ["xx"]]
    assert len(model.machines) == 3 + 1 + 1
    predictions = model.transform(make_corpus(spark, 2, 20)).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_unrelated_languages_use_one_classifier_each(spark):
    # Synthetic languages, each using eight of the same 26 letters.
    rng = random.Random(4)
    alphabets = {
        f"x{i}": "".join(rng.sample(string.ascii_lowercase, 8)) for i in range(80)
    }
    model = LanguageModel.fit(make_corpus(spark, 5, 8, alphabets), documents_per_side=8)
    assert len(model.machines) == 80
    predictions = model.transform(make_corpus(spark, 6, 3, alphabets)).collect()
    assert np.mean([row.lang_pred == row.lang for row in predictions]) > 0.96


def test_fit_raises_when_labels_exceed_max_languages(spark):
    with pytest.raises(ValueError, match="raise max_languages"):
        LanguageModel.fit(make_corpus(spark, 1, 2), max_languages=4)


def test_single_family_uses_only_pairwise_classifiers(spark):
    similar_alphabets = {language: ALPHABETS[language] for language in ("da", "sv")}
    model = LanguageModel.fit(make_corpus(spark, 1, 20, similar_alphabets))
    assert len(model.machines) == 1
    assert all(
        row.lang_pred == row.lang
        for row in model.transform(
            make_corpus(spark, 2, 10, similar_alphabets)
        ).collect()
    )


def test_long_text_is_classified_without_truncation(spark, model):
    rng = random.Random(3)
    text = f"{random_text(rng, 12_000, ALPHABETS['da'])} {random_text(rng, 60_000, ALPHABETS['pt'])}"
    assert model.transform(make_documents(spark, [text])).first().lang_pred == "pt"


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = (
        model.transform(make_documents(spark, [None, "", " 12 €?", "😀", "ж"]))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.score > 0) for row in predictions] == [
        ("und", False)
    ] * 4 + [("xx", True)]


def test_model_is_unchanged_by_repartitioning_duplicates_and_save_load(
    spark, model, tmp_path
):
    duplicated = (
        make_corpus(spark, 1, 30).union(make_corpus(spark, 1, 30)).repartition(5)
    )
    LanguageModel.fit(duplicated, documents_per_side=20).save(spark, tmp_path)
    assert np.allclose(LanguageModel.load(spark, tmp_path).machines, model.machines)


def test_fit_handles_single_language_and_empty_input(spark):
    docs = make_documents(spark, ["word", "mot", None], lang=["en", None, "fr"])
    assert sorted(
        row.lang_pred for row in LanguageModel.fit(docs).transform(docs).collect()
    ) == ["en", "en", "und"]
    assert {
        row.lang_pred
        for row in LanguageModel.fit(docs.limit(0)).transform(docs).collect()
    } == {"und"}


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, source_dir, tmp_path
):
    docs = read_sample_table(source_dir)
    masked_docs = [
        doc | {"lang": "hidden"} if is_held_out(doc["doc_id"]) else doc for doc in docs
    ]
    pq.write_table(pa.Table.from_pylist(masked_docs), tmp_path / "documents.parquet")
    predictions = {
        row.doc_id: row for row in jobs.document_languages(spark, tmp_path).collect()
    }
    assert all(
        row.held_out == is_held_out(doc_id) and row.lang_pred != "hidden"
        for doc_id, row in predictions.items()
    )
    assert (
        np.mean(
            [
                predictions[doc["doc_id"]].lang_pred == doc["lang"]
                for doc in docs
                if is_held_out(doc["doc_id"])
            ]
        )
        > 0.96
    )
