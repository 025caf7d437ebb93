"""Document quality scoring with attention-based multiple-instance learning.

A document is a bag of passages with a single label. The network learns from these labels which passages to attend
to, so a few informative passages can determine a long document's score, and the attention weights identify them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    xxhash64,
)

from parcelwise.fitted import Fitted
from parcelwise.llm import arrays
from parcelwise.llm.arrays import RaggedArray
from parcelwise.llm.attention import GatedAttention
from parcelwise.llm.documents import spread, restore_input_columns, prefix_input_columns
from parcelwise.llm.passages import NUM_FEATURES, encode_passages
from parcelwise.llm.training import sigmoid

# All features are in [0, 1]. A shared scale factor avoids amplifying noise in low-variance features.
_INPUT_SCALE = 5.0
_PRIOR_STRENGTH = 0.5
_TRAINING_STEPS = 150


@dataclass(frozen=True)
class QualityModel(Fitted):
    """Fitted model state: passage length, mean feature vector of the training passages, and network weights by name."""

    passage_words: int
    centre: list[float]
    network: dict[str, list]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        passage_words: int = 96,
        max_documents: int = 4000,
        max_passages: int = 50_000,
    ) -> QualityModel:
        """Train on ``labels``, a DataFrame of ``doc_id`` and a ``label`` of 0 or 1.

        Documents are sampled by id hash, up to ``max_documents`` complete documents and ``max_passages`` passages in
        total. Null ids and labels are ignored, and conflicting labels for an id are averaged. If there are no
        labels, every document scores 0.5.
        """
        bags, targets = _collect_training_bags(
            docs, labels, passage_words, max_documents, max_passages
        )
        network, feature_means = GatedAttention.initial(NUM_FEATURES), np.zeros(
            NUM_FEATURES
        )
        if len(targets):
            feature_means = bags.values.mean(axis=0, dtype=np.float64)
            network = network.trained(
                _centre_and_scale(bags, feature_means),
                targets,
                _PRIOR_STRENGTH / len(targets),
                _TRAINING_STEPS,
            )
        return cls(
            passage_words,
            feature_means.tolist(),
            {name: weights.tolist() for name, weights in network._asdict().items()},
        )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, and ``attention``, the attention weights in passage order.

        Only ``text`` is read, and it is never truncated. A null or empty text is treated as one empty passage.
        Identical texts get identical scores.
        """
        network = GatedAttention(
            **{name: np.array(weights) for name, weights in self.network.items()}
        )
        feature_means = np.array(self.centre)
        passage_words = self.passage_words

        @arrow_udf("score double, attention array<double>")
        def predict_quality(texts: pa.Array) -> pa.Array:
            chunks = []
            for bags in _encode_bags(texts, passage_words):
                output = network.forward(_centre_and_scale(bags, feature_means))
                attention = pa.ListArray.from_arrays(
                    bags.offsets.astype(np.int32), output.attention
                )
                chunks.append(
                    pa.StructArray.from_arrays(
                        [sigmoid(output.logits), attention], ["score", "attention"]
                    )
                )
            return pa.concat_arrays(chunks)

        predictions = prefix_input_columns(
            spread(docs), predict_quality(coalesce("text", lit(""))).alias("found")
        )
        return restore_input_columns(
            predictions.select("*", "found.*"), "score", "attention"
        )


def _encode_bags(texts: pa.Array, passage_words: int) -> Iterator[RaggedArray]:
    for batch in arrays.slice_text_batches([pa.record_batch({"text": texts})]):
        yield encode_passages(batch["text"], passage_words)


def _centre_and_scale(bags: RaggedArray, feature_means: np.ndarray) -> RaggedArray:
    return RaggedArray(_INPUT_SCALE * (bags.values - feature_means), bags.offsets)


def _collect_training_bags(
    docs: DataFrame,
    labels: DataFrame,
    passage_words: int,
    max_documents: int,
    max_passages: int,
) -> tuple[RaggedArray, np.ndarray]:
    @arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                bag.tobytes()
                for bags in _encode_bags(texts, passage_words)
                for bag in bags.rows()
            ],
            pa.binary(),
        )

    labels_by_id = (
        labels.select("doc_id", col("label").cast("double")).dropna().groupBy("doc_id")
    )
    matched_labels = labels_by_id.agg(avg("label").alias("label")).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id")).limit(max_documents)
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    encoded = texts.distinct().select(
        xxhash64("doc_id", "text").alias("draw"), "label", encode("text").alias("bag")
    )

    n_passages = length("bag") / (4 * NUM_FEATURES)
    sample = (
        encoded.orderBy("draw").limit(max_documents).where(n_passages <= max_passages)
    )
    running_total = F.sum(n_passages).over(Window.orderBy("draw"))
    table = (
        sample.withColumn("so_far", running_total)
        .where(col("so_far") <= max_passages)
        .toArrow()
        .sort_by("draw")
    )
    bag_bytes = arrays.ragged_from_strings(table["bag"].combine_chunks())
    bags = RaggedArray(
        bag_bytes.values.view(np.float32).reshape(-1, NUM_FEATURES),
        bag_bytes.offsets // (4 * NUM_FEATURES),
    )
    return bags, table["label"].to_numpy()
