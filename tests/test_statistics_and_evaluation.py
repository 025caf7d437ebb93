"""Tests for significance testing, correlations and model evaluation metrics."""

from __future__ import annotations

from math import nan

import numpy as np
import pytest

from parcelwise.operators import evaluation, statistics
from tests import brute_force
from tests.helpers import make_df, rows


def assert_anova(result, df, value_col):
    row_count, group_count, f_statistic, p_value = brute_force.anova(
        df, value_col, result.factor
    )
    assert (result.row_count, result.group_count) == (row_count, group_count)
    assert result.f_statistic == pytest.approx(f_statistic, rel=1e-9)
    assert result.p_value == (
        pytest.approx(p_value, rel=1e-4) if p_value >= 1e-12 else 0
    )


def test_group_differences_match_reference_anova(result_of):
    assert len(result_of("group_difference_test")) == 6
    for result in result_of("group_difference_test").itertuples():
        assert_anova(result, result_of("inner_join"), result.measure)


def test_hypothesis_tests_use_train_split(result_of):
    assert len(result_of("hypothesis_tests")) == 3
    for result in result_of("hypothesis_tests").itertuples():
        assert_anova(
            result, result_of("bin_homes").query("split_name == 'train'"), "logerror"
        )
        assert result.significant == (result.p_value < 0.05)


def test_anova_is_null_with_too_few_groups_or_zero_within_group_variance(spark):
    df = make_df(
        spark,
        y=[0.1, 0.1, 0.1, 0.7],
        single=[""] * 4,
        tight=[1, 1, 1, 2],
        void=[nan] * 4,
    ).repartition(3)
    assert rows(
        statistics.one_way_anova(df, ["y"], ["single", "tight", "void"]), "factor"
    ) == [
        ("y", "single", 4, 1, None, None),
        ("y", "tight", 4, 2, None, None),
        ("y", "void", 0, 0, None, None),
    ]


def test_statistics_are_numerically_stable_with_large_offset(spark):
    rng = np.random.default_rng(3)
    x, noise = rng.normal(size=(2, 2000))
    df = make_df(
        spark, x=x, shifted=x + 1e8, y=x + noise, group=rng.integers(0, 40, 2000)
    )
    unshifted, shifted = rows(
        statistics.one_way_anova(df, ["x", "shifted"], ["group"]).select("f_statistic")
    )
    assert shifted == pytest.approx(unshifted, rel=1e-5)
    unshifted, shifted = rows(
        statistics.compute_correlations(df, [("x", "y"), ("shifted", "y")]).select(
            "correlation"
        )
    )
    assert shifted == pytest.approx(unshifted, rel=1e-6)


def test_f_score_is_null_for_constant_missing_and_perfectly_correlated_features(spark):
    y = [0.1, 0.2, 0.4, 0.7]
    df = make_df(
        spark,
        y=y,
        noisy=[1.0, 3.0, 2.0, 9.0],
        flat=[0.3] * 4,
        exact=[3 * v + 1 for v in y],
        void=[nan] * 4,
    )
    scores_df = statistics.best_by_f_score(
        df.repartition(3), ["noisy", "flat", "exact", "void"], "y", k=3
    )
    assert rows(
        scores_df.selectExpr(
            "feature", "row_count", "f_score IS NULL", "position", "selected"
        )
    ) == [
        ("noisy", 4, False, 1, True),
        ("exact", 4, True, 2, False),
        ("flat", 4, True, 3, False),
        ("void", 0, True, 4, False),
    ]


def test_sums_of_squares_with_reduced_and_full_precision_residuals(spark):
    df = make_df(
        spark,
        **{
            "y actual": [0.0, 1.0, nan],
            "model 1.0": [0.004, 0.996, 5.0],
            "void": [nan] * 3,
        },
    )
    model_row, null_row = rows(
        evaluation.compute_sums_of_squares(df, "y actual", ["model 1.0", "void"]),
        "model",
    )
    assert model_row == (
        "model 1.0",
        2,
        0,
        pytest.approx(2 * 0.496**2),
        pytest.approx(2 * 0.496**2),
        0,
        0,
    )
    assert null_row == ("void", 0, None, None, None, None, None)
    assert evaluation.compute_sums_of_squares(
        df, "y actual", ["model 1.0"], None
    ).first().sse == pytest.approx(0.000032)


def test_model_comparison_reports_undefined_metrics_as_null(spark):
    df = make_df(
        spark, split_name=["train", "train", None], y=[1.0, 1.0, 5.0], m=[0.0, 2.0, 0.0]
    )
    metrics_df = evaluation.compare_models(df, "y", ["m"], splits=["validate"])
    assert rows(metrics_df, "split_name") == [
        ("m", "train", 2, 1, None),
        ("m", "validate", 0, None, None),
    ]


def test_final_readout_always_has_four_rows(spark):
    df = make_df(
        spark,
        split_name=["train", "train", "test"],
        y=[0.0, 4.0, 1.0],
        m=[1.0, 3.0, 4.0],
    )
    assert rows(evaluation.final_readout(df, "y", "m")) == [
        ("Baseline", 2, 2, 2, 0),
        ("Train", 2, 1, 2, -0.5),
        ("Validate", 0, None, 2, None),
        ("Final (test)", 1, 3, 2, 0.5),
    ]


def test_histogram_handles_uniform_constant_and_all_nan_columns(spark):
    df = make_df(spark, even=list(range(11)), flat=[2.0] * 11, void=[nan] * 11)
    *uniform_bins, constant_bin = rows(
        evaluation.equal_width_histogram(df, df.columns), "series", "bin_number"
    )
    assert uniform_bins == [
        ("even", n, n - 1, n, 2 if n == 10 else 1) for n in range(1, 11)
    ]
    assert constant_bin == ("flat", 1, 2, 2, 11)
