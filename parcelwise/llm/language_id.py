"""Hierarchical language identification: predict the language family, then the language within that family.

Both stages use linear SVMs on hashed byte n-grams. Families differ widely, so they are classified one-vs-rest.
Languages within a family are classified one-vs-one, which lets each SVM focus on the features that separate one pair.
Spark trains each SVM in its own task, and prediction is a map over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    xxhash64,
)

from parcelwise.fitted import Fitted
from parcelwise.llm import arrays
from parcelwise.llm.documents import spread, restore_input_columns, prefix_input_columns
from parcelwise.llm.training import minimize, sigmoid
from parcelwise.operators.layout import collect_at_most
from parcelwise.sources.literals import create_small_df

UNDETERMINED = "und"

# Groups of closely related languages, by their ISO 639-1 codes.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "indic": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_LETTER_PATTERN = r"\p{L}"
_FEATURE_BITS = 14
_NUM_FEATURES = 2**_FEATURE_BITS
_NGRAM_MASKS = np.array([[2 ** (8 * size) - 1] for size in (1, 2, 3, 4)], np.uint32)
_FIBONACCI_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 2**16
# Augment each training text with snippets of these byte lengths so the model also handles short texts.
_SNIPPET_BYTES = (8, 16, 32, 64, 128)
_SLOTS_PER_SAMPLE = 8
_MIN_SAMPLES_PER_LANGUAGE = 5
_PENALTY = 1e-4
_MARGIN_TO_LOGIT = 4.0


@dataclass(frozen=True)
class LanguageModel(Fitted):
    """Languages by family, and SVM weights: the one-vs-rest family models, then each family's one-vs-one models."""

    families: list[list[str]]
    machines: list[list[float]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        families: Mapping[str, tuple[str, ...]] = FAMILIES,
        documents_per_side: int = 500,
        max_languages: int = 256,
    ) -> LanguageModel:
        """Train on rows with a non-null ``lang`` and at least one letter in ``text``.

        Each SVM uses at most ``documents_per_side`` distinct texts per class, or five per language in the class if
        that is more, sampled by text hash. A language not listed in ``families`` forms its own family.
        ``max_languages`` bounds the total sample size: exceeding it raises an error rather than dropping labels.
        """
        labelled = docs.select("lang", "text").where(
            col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
        )
        sample = _sample_text_hashes(labelled, documents_per_side, max_languages)
        family_by_language = {
            language: ("family", name)
            for name, members in families.items()
            for language in members
        }
        languages_by_family: dict[tuple[str, str], list[str]] = {}
        for language in sample:
            languages_by_family.setdefault(
                family_by_language.get(language, ("language", language)), []
            ).append(language)
        family_groups = list(languages_by_family.values())

        tasks = [
            (family, rest)
            for family in family_groups
            if (rest := [other for other in sample if other not in family])
        ]
        tasks += [
            ([first], [second])
            for family in family_groups
            for first, second in combinations(family, 2)
        ]
        if not tasks:
            return cls(family_groups, [])
        assignments = [
            (
                task_id,
                language,
                sign,
                max(
                    _MIN_SAMPLES_PER_LANGUAGE,
                    documents_per_side // len(class_languages),
                ),
            )
            for task_id, classes in enumerate(tasks)
            for sign, class_languages in zip((1, -1), classes)
            for language in class_languages
        ]
        spark = docs.sparkSession
        sample_rows = [
            (language, text_hash, rank)
            for language, hashes in sample.items()
            for rank, text_hash in enumerate(hashes, 1)
        ]
        sample_keys = broadcast(
            create_small_df(spark, sample_rows, "lang string, draw long, place int")
        )
        examples = (
            labelled.withColumn("draw", xxhash64("text"))
            .join(sample_keys, ["lang", "draw"])
            .dropDuplicates(["lang", "draw"])
            .join(
                broadcast(
                    create_small_df(
                        spark,
                        assignments,
                        "duel long, lang string, sign int, quota int",
                    )
                ),
                "lang",
            )
            .where("place <= quota")
        )
        by_task = examples.repartition(len(tasks), "duel").groupBy("duel")
        trained = by_task.applyInArrow(_train_svm, "duel long, weights array<double>")
        return cls(family_groups, [row.weights for row in sorted(trained.collect())])

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and a confidence ``score`` in [0, 1] that increases with each stage's minimum margin.

        Only ``text`` is read, and it is never truncated. Null texts and texts without letters get ``und`` with score
        0, as do all texts if the model had no training data. Ties are broken alphabetically by language.
        """
        classifier = _HierarchicalClassifier.of(
            self.families,
            np.array(self.machines, np.float32).reshape(-1, _NUM_FEATURES),
        )

        @arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            languages, scores = zip(*classifier.identify(texts))
            columns = [pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
            return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

        predictions = prefix_input_columns(
            spread(docs), predict_language(coalesce("text", lit(""))).alias("found")
        )
        return restore_input_columns(
            predictions.select("*", "found.*"), "lang_pred", "score"
        )


@dataclass(frozen=True)
class _OneVsRest:
    """One-vs-rest classifier with one SVM for each of ``size`` classes. A single class needs no SVM."""

    size: int
    weights: np.ndarray

    def play(self, features: np.ndarray) -> tuple[int, float]:
        """Return the class with the largest margin and a confidence based on the gap to the second largest."""
        if self.size == 1:
            return 0, 1.0
        margins = self.weights @ features
        second, best = np.sort(margins)[-2:]
        return int(margins.argmax()), float(
            sigmoid(_MARGIN_TO_LOGIT * (best - second) / 2)
        )


@dataclass(frozen=True)
class _OneVsOne:
    """One-vs-one classifier with one SVM for each pair of ``size`` classes, in ``combinations`` order."""

    size: int
    weights: np.ndarray

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        return np.triu_indices(self.size, 1)

    def play(self, features: np.ndarray) -> tuple[int, float]:
        """Return the class with the largest minimum pairwise margin, and its confidence.

        A class that wins all its pairwise comparisons is always selected.
        """
        if self.size == 1:
            return 0, 1.0
        margins = np.full((self.size, self.size), np.inf)
        margins[self._pairs] = self.weights @ features
        margins.T[self._pairs] = -margins[self._pairs]
        min_margins = margins.min(axis=1)
        return int(min_margins.argmax()), float(
            sigmoid(_MARGIN_TO_LOGIT * min_margins.max())
        )


@dataclass(frozen=True)
class _HierarchicalClassifier:
    families: list[list[str]]
    between: _OneVsRest
    within: list[_OneVsOne]

    @classmethod
    def of(
        cls, families: list[list[str]], weights: np.ndarray
    ) -> _HierarchicalClassifier:
        sizes = list(map(len, families))
        n_family_models = len(families) if len(families) > 1 else 0
        family_weights, *language_weights = np.split(
            weights,
            np.cumsum([n_family_models, *(size * (size - 1) // 2 for size in sizes)]),
        )
        return cls(
            families,
            _OneVsRest(len(families), family_weights),
            list(map(_OneVsOne, sizes, language_weights)),
        )

    def identify(self, texts: pa.Array) -> Iterator[tuple[str, float]]:
        for text, has_letter in zip(
            _to_lowercase_bytes(texts),
            pc.match_substring_regex(texts, _LETTER_PATTERN).to_pylist(),
        ):
            if not has_letter or not self.families:
                yield UNDETERMINED, 0.0
                continue
            features = _features(text)
            family, family_score = self.between.play(features)
            language, language_score = self.within[family].play(features)
            yield self.families[family][language], family_score * language_score


def _sample_text_hashes(
    labelled: DataFrame, sample_size: int, max_languages: int
) -> dict[str, list[int]]:
    """Return up to ``sample_size`` text hashes per language, in ascending order.

    Each hash is the minimum of one of a fixed number of buckets. The minimums are partially aggregated before the
    shuffle, so a dominant language does not cause skew.
    """
    n_buckets = _SLOTS_PER_SAMPLE * sample_size
    text_hash = xxhash64("text")
    min_hashes = (
        labelled.groupBy("lang", pmod(text_hash, lit(n_buckets)).alias("slot"))
        .agg(F.min(text_hash))
        .drop("slot")
    )
    error_message = f"more than {max_languages} languages are labelled; check the labels, or raise max_languages"
    by_language = groupby(
        sorted(collect_at_most(min_hashes, max_languages * n_buckets, error_message)),
        lambda row: row.lang,
    )
    sample = {
        language: [min_hash for _, min_hash in rows][:sample_size]
        for language, rows in by_language
    }
    if len(sample) > max_languages:
        raise ValueError(error_message)
    return sample


def _to_lowercase_bytes(texts: pa.Array) -> Iterator[np.ndarray]:
    return arrays.ragged_from_strings(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    ).rows()


def _features(text: np.ndarray) -> np.ndarray:
    """Return the square roots of the hashed n-gram frequencies, a vector with unit L2 norm."""
    ngrams = arrays.sliding_uint64(text)
    counts = np.zeros(_NUM_FEATURES, np.float32)
    for start in range(0, len(text), _CHUNK_BYTES):
        hashes = (
            ngrams[start : start + _CHUNK_BYTES].astype(np.uint32) & _NGRAM_MASKS
        ) * _FIBONACCI_MULTIPLIER
        counts += np.bincount(
            (hashes >> (32 - _FEATURE_BITS)).ravel(), minlength=_NUM_FEATURES
        ).astype(np.float32)
    return np.sqrt(counts / np.float32(len(_NGRAM_MASKS) * len(text)))


def _train_svm(examples: pa.Table) -> pa.Table:
    """Fit one linear SVM with squared hinge loss."""
    examples = examples.sort_by([("draw", "ascending"), ("lang", "ascending")])
    indices, values = [], []
    for text, text_hash in zip(
        _to_lowercase_bytes(examples["text"].combine_chunks()),
        examples["draw"].to_pylist(),
    ):
        snippets = (
            text[text_hash % max(1, len(text) - size) :][:size]
            for size in _SNIPPET_BYTES
        )
        for features in map(_features, (text, *snippets)):
            indices.append(np.flatnonzero(features))
            values.append(features[indices[-1]])
    signs = np.repeat(examples["sign"].to_numpy(), 1 + len(_SNIPPET_BYTES))
    sizes = np.array([len(row_indices) for row_indices in indices])
    indices, values = np.concatenate(indices), np.concatenate(values) * np.repeat(
        signs, sizes
    )
    starts = arrays.lengths_to_offsets(sizes)[:-1]

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        slack = np.maximum(1 - np.add.reduceat(weights[indices] * values, starts), 0)
        loss_descent = np.bincount(
            indices, values * np.repeat(slack, sizes), _NUM_FEATURES
        ) / len(slack)
        return np.mean(slack**2) + _PENALTY * weights @ weights, 2 * (
            _PENALTY * weights - loss_descent
        )

    weights = minimize(objective, np.zeros(_NUM_FEATURES), steps=200, tolerance=1e-4)
    return pa.table({"duel": examples["duel"][:1], "weights": [weights]})
