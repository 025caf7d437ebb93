"""All URLs in these tests are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from parcelwise.llm.url_filter import Rule, UrlModel, classify_urls
from tests.helpers import make_df, physical_plan, rows
from tests.llm.corpora import random_text

RULES = [
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("allow", "a.example.org", "/e"),
]


def make_labelled_urls(spark, seed, count):
    rng = random.Random(seed)
    templates = [
        "https://{}-casino.test/{}",
        "http://{}.test/pills/{}",
        "https://{}-news.test/{}",
        "http://{}.test/{}",
    ]
    urls = [templates[i % 4].format(*random_text(rng, 2).split()) for i in range(count)]
    blocked = [i % 4 < 2 for i in range(count)]
    return make_df(
        spark, url=[*urls, None, "http://x.test"], blocked=[*blocked, True, None]
    )


@pytest.fixture(scope="module")
def model(spark):
    return UrlModel.fit(make_labelled_urls(spark, 1, 200), buckets=2**12, steps=8)


def test_classifies_unseen_urls_by_host_and_path(spark, model):
    predictions = classify_urls(
        make_labelled_urls(spark, 2, 200).dropna(), model
    ).collect()
    assert (
        np.mean([(row.verdict == "block") == row.blocked for row in predictions]) > 0.97
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "HTTP://WWW.Example.ORG/es/A?x=/b#c": (
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.example.org/es/": (
            "a.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        "http://org/": ("org", "/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "block"),
        "http://example.org:80/": ("example.org:80", "/", None, "block"),
        "x://É.Test?next=http://example.org/": ("É.test", "", None, "block"),
        "://\n/a\nb#": ("\n", "/a\nb", None, "block"),
        "http://a.org/"
        + "😀" * 50_000: ("a.org", "/" + "😀" * 50_000, "org/", "allow"),
        "example.org/es/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    result = classify_urls(
        make_df(spark, url=list(expected)), UrlModel([0.0], intercept=1.0), RULES
    )
    assert {row.url: row[1:5] for row in result.collect()} == expected


def test_preserves_duplicates_and_overwrites_colliding_columns(spark, model):
    pages = make_df(
        spark,
        url=["http://a.org/"] * 2,
        HOST=[1, 2],
        row=[3, 4],
        host_grams=[5, 6],
        verdict=[7, 8],
    )
    result = classify_urls(pages, model, RULES)
    assert result.columns == [
        "url",
        "row",
        "host_grams",
        "host",
        "path",
        "rule",
        "verdict",
        "block_score",
    ]
    assert rows(result.select("row", "host_grams", "verdict"), "row") == [
        (3, 5, "allow"),
        (4, 6, "allow"),
    ]
    assert classify_urls(pages.limit(0), model).isEmpty()


def test_model_fit_without_labels_allows_all_urls_with_neutral_score(spark):
    untrained_model = UrlModel.fit(make_labelled_urls(spark, 1, 0))
    assert set(
        rows(
            classify_urls(make_labelled_urls(spark, 1, 4), untrained_model).select(
                "verdict", "block_score"
            )
        )
    ) == {("allow", 0.5)}


def test_classification_prunes_html_column_and_uses_no_python_udfs_or_shuffle(
    spark, model, tiny_dir
):
    result = classify_urls(
        spark.read.parquet(f"{tiny_dir}/pages.parquet"), model, RULES
    ).select("page_id", "verdict")
    assert not re.search("Python|Arrow|Pandas|Exchange|html", physical_plan(result))
