"""Classify URLs with explicit rules, falling back to logistic regression. Uses only built-in SQL functions."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    concat,
    exp,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from parcelwise.fitted import Fitted
from parcelwise.llm.documents import (
    ascii_lower,
    restore_input_columns,
    prefix_input_columns,
)
from parcelwise.llm.training import minimize
from parcelwise.sources.workspace import materialize

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_URL_PARTS = ("host", "path")
_NGRAM_SIZES = (3, 4, 5)


class Rule(NamedTuple):
    """An allow or block rule for a lowercase ``host`` and its subdomains, matching paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel(Fitted):
    """Logistic regression on the hashed character n-grams of a URL's host and path.

    Host and path features are each normalized to unit length, so a long path cannot dominate the score.
    """

    weights: list[float]
    intercept: float

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        buckets: int = 2**14,
        penalty: float = 1e-5,
        max_urls: int = 20_000,
        steps: int = 30,
    ) -> UrlModel:
        """Fit the model on ``url`` and boolean ``blocked`` columns, using one SQL aggregation per gradient.

        Rows with nulls are dropped, and at most ``max_urls`` distinct rows are sampled by hash. If no rows remain,
        every URL scores 0.5.
        """
        distinct_df = (
            train_df.select("url", col("blocked").cast("int").alias("label"))
            .dropna()
            .distinct()
        )
        sample = distinct_df.orderBy(xxhash64("url"), "url", "label").limit(max_urls)
        examples = sample.withColumns(_parse_url(col("url"))).withColumn(
            "example", monotonically_increasing_id()
        )
        features = materialize(
            examples.select("example", "label", inline(_features(buckets)))
        ).coalesce(1)
        terms = features.select(
            "example", "label", "scale", explode("buckets").alias("bucket")
        )
        num_examples = terms.where("bucket = 0").count()

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = _log_loss_and_gradient(terms, params)
            return (
                loss / num_examples + penalty / 2 * params @ params,
                gradient / num_examples + penalty * params,
            )

        initial_params = np.zeros(1 + buckets)
        intercept, *weights = (
            minimize(objective, initial_params, steps, tolerance=1e-3)
            if num_examples
            else initial_params
        ).tolist()
        return cls(weights, intercept)

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``block_score``, the probability of being blocked, to rows with a ``host`` and a ``path``."""
        # Pass the weights as JSON so they reach Spark in one call and are constant-folded into a single array.
        weights = from_json(
            lit(json.dumps([self.intercept, *self.weights])), "array<double>"
        )

        def score_part(part: Column) -> Column:
            return part["scale"] * aggregate(
                part["buckets"], lit(0.0), lambda acc, bucket: acc + weights[bucket]
            )

        logit = aggregate(
            _features(len(self.weights)),
            lit(0.0),
            lambda acc, part: acc + score_part(part),
        )
        return urls.withColumn("block_score", 1 / (1 + exp(-logit)))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to a DataFrame with a ``url`` column.

    The longest matching rule takes precedence, with ties broken by list order. If no rule matches, the URL is
    blocked when its score exceeds ``threshold``.

    The host follows the first ``://`` and has A-Z lowercased; the path ends at ``?`` or ``#``. Both are empty if the
    URL is null or has no ``://``. URLs are never truncated. Rows are classified independently, so duplicates are
    preserved and there is no shuffle. The new columns overwrite existing columns of the same name.
    """
    host, path = col("host"), col("path")
    rule_decisions = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    model_verdict = when(col("block_score") > threshold, "block").otherwise("allow")
    decision = coalesce(
        *rule_decisions,
        struct(lit(None).cast("string").alias("rule"), model_verdict.alias("verdict")),
    )
    scored = model.score(
        prefix_input_columns(pages).withColumns(_parse_url(col("given_url")))
    )
    classified = scored.withColumn("decision", decision).select("*", "decision.*")
    return restore_input_columns(
        classified, "host", "path", "rule", "verdict", "block_score"
    )


def _parse_url(url: Column) -> dict[str, Column]:
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return {"host": ascii_lower(host), "path": path}


def _features(buckets: int) -> Column:
    """Build an array of (``buckets``, ``scale``) structs: one for the intercept (bucket 0) and one per URL part."""

    def hash_ngrams(part: str) -> Column:
        text = concat(lit("^"), ascii_lower(col(part)), lit("$"))
        ngrams = concat(
            *(
                regexp_extract_all(text, lit(f"(?s)(?=(.{{{size}}}))."))
                for size in _NGRAM_SIZES
            )
        )
        return transform(
            ngrams, lambda ngram: 1 + pmod(F.hash(lit(part), ngram), lit(buckets))
        )

    def add_scale(indices: Column) -> Column:
        return struct(
            indices.alias("buckets"),
            (1 / sqrt(greatest(F.size(indices), lit(1)))).alias("scale"),
        )

    return transform(array(lit([0]), *map(hash_ngrams, _URL_PARTS)), add_scale)


def _log_loss_and_gradient(
    terms: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the log loss and its gradient.

    The loss is summed over the intercept bucket, which appears exactly once per example.
    """
    # Unlike a literal, an inline table is left out of the query plan string, which Spark retains for every step.
    weights_sql = "SELECT posexplode(col1) AS (bucket, weight) FROM VALUES (from_json(:weights, 'array<double>'))"
    weights_df = broadcast(
        terms.sparkSession.sql(weights_sql, {"weights": json.dumps(weights.tolist())})
    )
    logits = (
        terms.join(weights_df, "bucket")
        .groupBy("example")
        .agg(expr("sum(scale * weight) AS z"))
    )
    by_bucket = terms.join(broadcast(logits), "example").groupBy("bucket")
    sums = by_bucket.agg(
        expr("sum(scale * (1 / (1 + exp(-z)) - label))"),
        expr(
            "sum(IF(bucket = 0, greatest(z, 0) + log1p(exp(-abs(z))) - label * z, 0))"
        ),
    )
    buckets, gradients, losses = zip(*sums.collect())
    return sum(losses), np.bincount(buckets, gradients, len(weights))
