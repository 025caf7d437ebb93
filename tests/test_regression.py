"""Tests for regression jobs against NumPy reference results and for fits on degenerate inputs."""

from __future__ import annotations

from math import nan

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from parcelwise.models import solvers
from parcelwise.models.regression import Design, FeatureCombinations, Regression
from parcelwise.models.tweedie import fit_tweedie
from parcelwise.plans import fitting
from parcelwise.sources.workspace import Workspace
from parcelwise.study.sales import HOME_MEASURES
from tests import brute_force
from tests.helpers import make_df, to_pandas

FEATURES = list(HOME_MEASURES)


@pytest.fixture(scope="module")
def sales(result_of) -> pd.DataFrame:
    complete_sales = (
        result_of("inner_join")
        .dropna(subset=[*FEATURES, "logerror"])
        .set_index("transactionid")
    )
    return complete_sales.assign(
        split_name=complete_sales["parcelid"].map(brute_force.split_of)
    )


@pytest.fixture(scope="module")
def train(sales) -> pd.Series:
    return sales["split_name"] == "train"


@pytest.fixture(scope="module")
def standardized(sales, train) -> pd.DataFrame:
    return (sales[FEATURES] - sales.loc[train, FEATURES].mean()) / sales.loc[
        train, FEATURES
    ].std(ddof=0)


def get_verified_coefficients(result, sales, features) -> tuple[np.ndarray, float]:
    """Return a job's coefficients and intercept after checking that they reproduce its reported RMSE values."""
    terms = result.set_index("term")["coefficient"]
    predictions = terms["intercept"] + features @ terms[FEATURES]
    for split in ("train", "validate"):
        split_mask = sales["split_name"] == split
        expected_rmse = brute_force.rmse(
            sales["logerror"][split_mask], predictions[split_mask]
        )
        assert result[f"{split}_rmse"].tolist() == pytest.approx([expected_rmse] * 7)
    return terms[FEATURES].to_numpy(), terms["intercept"]


def test_linear_regression(result_of, sales, train):
    coefficients, intercept = get_verified_coefficients(
        result_of("linear_regression"), sales, sales[FEATURES]
    )
    expected, expected_intercept = brute_force.least_squares(
        sales.loc[train, FEATURES], sales["logerror"][train]
    )
    np.testing.assert_allclose(
        [*coefficients, intercept], [*expected, expected_intercept], rtol=1e-8
    )


def test_lasso_regression(result_of, sales, train, standardized):
    coefficients, intercept = get_verified_coefficients(
        result_of("lasso_regression"), sales, standardized
    )
    brute_force.assert_lasso_optimal(
        standardized[train], sales["logerror"][train], coefficients, intercept, 0.001
    )


def test_tweedie_regression_with_power_zero_matches_ridge(
    result_of, sales, train, standardized
):
    coefficients, intercept = get_verified_coefficients(
        result_of("tweedie_regression"), sales, standardized
    )
    residual = (sales["logerror"] - intercept - standardized @ coefficients)[train]
    assert residual.mean() == pytest.approx(0, abs=1e-12)
    np.testing.assert_allclose(
        standardized[train].T @ residual / train.sum(), coefficients, rtol=1e-8
    )


def test_polynomial_regression(result_of, sales, train, standardized):
    terms = brute_force.add_quadratic_terms(standardized)
    coefficients, intercept = brute_force.least_squares(
        terms[train], sales["logerror"][train]
    )
    result = result_of("polynomial_regression").set_index("transactionid")
    assert result["split_name"].sort_index().equals(sales["split_name"].sort_index())
    np.testing.assert_allclose(
        result.loc[sales.index, "prediction"],
        intercept + terms @ coefficients,
        atol=1e-9,
    )


def test_pca_regression(result_of, sales, train, standardized):
    loadings = np.linalg.svd(standardized[train], full_matrices=False)[2][:3]
    loadings *= np.sign(loadings[np.arange(3), np.abs(loadings).argmax(axis=1)])[
        :, None
    ]
    components = standardized.to_numpy() @ loadings.T
    coefficients, intercept = brute_force.least_squares(
        components[train], sales["logerror"][train]
    )
    result = result_of("pca_regression").set_index("transactionid").loc[sales.index]
    np.testing.assert_allclose(result[["pc1", "pc2", "pc3"]], components, atol=1e-9)
    np.testing.assert_allclose(
        result["prediction"], intercept + components @ coefficients, atol=1e-10
    )


def test_feature_elimination(result_of, sales, train):
    features = sales[FEATURES].assign(
        **{f"fips_code_{code}": sales["fips"] == code for code in (6037, 6059, 6111)}
    )
    expected = brute_force.elimination_ranks(
        features[train], sales["logerror"][train], keep=3, tie=0
    )
    result = result_of("rfe_ranking").sort_values("position")
    assert list(zip(result["ranking"], result["feature"])) == sorted(
        (rank, name) for name, rank in expected.items()
    )


def test_lasso_penalty_search_saves_best_model(
    spark, source_dir, tmp_path, result_of, sales, train, standardized
):
    trials = to_pandas(fitting.lasso_penalty_search(spark, source_dir, tmp_path))
    assert (
        trials["train_rmse"].is_monotonic_decreasing and trials["feature_count"][0] == 0
    )
    rmse_cols = ["train_rmse", "validate_rmse"]
    np.testing.assert_allclose(
        trials.query("penalty == 0.001")[rmse_cols],
        result_of("lasso_regression")[rmse_cols][:1],
    )
    (best_trial,) = trials.query("is_best").itertuples()
    assert best_trial.validate_rmse == trials["validate_rmse"].min()
    model = Regression.load(spark, f"{tmp_path}/model")
    features = standardized[train]
    target = sales["logerror"][train]
    brute_force.assert_lasso_optimal(
        features, target, model.coefficients, model.intercept, best_trial.penalty
    )


def test_predictions_are_stored_for_all_splits(spark, source_dir, tmp_path, sales):
    fitting.linear_regression(spark, source_dir, tmp_path)
    predictions = to_pandas(Workspace(spark, tmp_path).read("predictions")).set_index(
        "transactionid"
    )
    model = Regression.load(spark, f"{tmp_path}/model")
    assert len(predictions) == len(sales)
    expected = model.intercept + sales[FEATURES] @ model.coefficients
    np.testing.assert_allclose(predictions.loc[sales.index, "prediction"], expected)


def test_home_value_predictions_satisfy_tweedie_score_equations(result_of, source_dir):
    properties = pd.read_parquet(f"{source_dir}/properties_2017.parquet")
    homes = result_of("tweedie_home_value").merge(properties)
    valid = properties.dropna(subset=["bathroomcnt", "bedroomcnt", "yearbuilt"]).query(
        "calculatedfinishedsquarefeet >= 50"
    )
    assert sorted(homes["parcelid"]) == sorted(valid["parcelid"])
    age = 2017 - homes["yearbuilt"]
    log_area = np.log(homes["calculatedfinishedsquarefeet"])
    features = homes[["bathroomcnt", "bedroomcnt"]].assign(age=age, area=log_area)
    coefficients, intercept = brute_force.least_squares(
        features, np.log(homes["predicted_value"])
    )
    np.testing.assert_allclose(
        np.exp(intercept + features @ coefficients), homes["predicted_value"]
    )
    train_df = homes.query("split_name == 'train' and taxvaluedollarcnt > 0")
    weighted = features.loc[train_df.index].assign(one=1).T / np.sqrt(
        train_df["predicted_value"]
    )
    np.testing.assert_allclose(
        weighted @ train_df["predicted_value"],
        weighted @ train_df["taxvaluedollarcnt"],
        rtol=1e-9,
    )


@pytest.fixture
def collinear(spark):
    """Build collinear data with a full one-hot encoding, a doubled feature, a constant and widely differing scales."""
    rng = np.random.default_rng(5)
    level = rng.integers(0, 3, 300)
    large = rng.integers(0, 5, 300) * 1e6
    indicators = pd.DataFrame({"a": level == 0, "b": level == 1, "c": level == 2})
    features = indicators.assign(large=large, twice=2 * large, flat=0.1)
    target = np.array([1.0, 2.0, 6.0])[level] + large * 1e-6 + rng.normal(size=300)
    return make_df(spark, **features, y=target).repartition(3), features, target


def test_collinear_features_yield_minimum_norm_solution(collinear):
    df, features, target = collinear
    # In the minimum-norm solution, indicator coefficients sum to 0 and "twice" has double the coefficient of "large".
    (a, b, slope), base_intercept = brute_force.least_squares(
        features[["a", "b", "large"]] / [1, 1, 1e6], target
    )
    shift = (a + b) / 3
    expected = [a - shift, b - shift, -shift, slope / 5e6, 2 * slope / 5e6, 0]
    intercept = base_intercept + shift
    feature_cols = list(features)
    combinations = FeatureCombinations.measure(df, feature_cols, "y")
    for design in (
        Design.measure(df, feature_cols, "y").unscaled(),
        combinations.design(feature_cols),
    ):
        model = design.least_squares()
        np.testing.assert_allclose(
            [*model.coefficients, model.intercept], [*expected, intercept], rtol=1e-7
        )
        assert design.rmse(model) == pytest.approx(
            brute_force.rmse(target, intercept + features @ expected)
        )


def test_lasso_matches_mllib(spark):
    a, b, c, noise = np.random.default_rng(9).normal(size=(4, 500))
    df = make_df(spark, a=a, b=a + 2 * b, c=c, y=3 + a - b + noise)
    model = Design.measure(df, list("abc"), "y").unscaled().lasso(0.2)
    assembled_df = VectorAssembler(
        inputCols=list("abc"), outputCol="features"
    ).transform(df)
    lasso = LinearRegression(
        labelCol="y", regParam=0.2, elasticNetParam=1, standardization=False, tol=1e-12
    )
    mllib_model = lasso.fit(assembled_df)
    np.testing.assert_allclose(
        [*model.coefficients, model.intercept],
        [*mllib_model.coefficients, mllib_model.intercept],
        1e-5,
    )


def test_elimination_drops_weakest_feature_and_breaks_ties_by_name(spark):
    a, b, c = np.random.default_rng(6).normal(size=(3, 200))
    design = Design.measure(
        make_df(spark, a=a, b=b, c=c, d=-c, y=5 * a + 2 * b + 0.1 * c),
        list("dcba"),
        "y",
    )
    assert design.unscaled().rank_by_elimination(keep=1) == {
        "a": 1,
        "b": 2,
        "c": 3,
        "d": 4,
    }


def test_missing_feature_yields_null_prediction_even_with_zero_coefficient(spark):
    model = Design.measure(
        make_df(spark, x=[1.0, 2.0], y=[3.0, 3.0]), ["x"], "y"
    ).lasso(0.1)
    assert [
        row.prediction
        for row in model.transform(make_df(spark, x=[7.0, nan, None])).collect()
    ] == [3, None, None]


@pytest.mark.parametrize("degree", [1, 5])
def test_fit_without_valid_rows_predicts_null(spark, degree):
    df = make_df(spark, a=[1.0], b=[2.0], y=[nan])
    design = Design.measure(df, ["a", "b"], "y", degree)
    for model in (
        design.least_squares(),
        design.lasso(1),
        design.ridge(1),
        design.on_principal_components(1),
    ):
        assert model.transform(df).first().prediction is None


def test_raises_when_feature_combinations_exceed_limit(collinear):
    with pytest.raises(ValueError, match="combinations"):
        FeatureCombinations.measure(collinear[0], ["a", "large"], "y", limit=9)


def test_tweedie_handles_collinear_and_constant_features(spark):
    x = np.linspace(0, 2, 50)
    df = make_df(spark, x=x, twice=2 * x, flat=[1.0] * 50, y=np.exp(1 + x))
    scored = to_pandas(fit_tweedie(df, ["x", "twice", "flat"], "y").transform(df))
    np.testing.assert_allclose(scored["prediction"], scored["y"])
    assert fit_tweedie(df, ["flat"], "y").transform(
        df
    ).first().prediction == pytest.approx(np.exp(1 + x).mean())


def test_lasso_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(solvers, "_MAX_LASSO_SWEEPS", 3)
    with pytest.raises(ArithmeticError, match="did not converge"):
        solvers.lasso(
            np.array([[1, 0.99, 0.5], [0.99, 1, 0.4], [0.5, 0.4, 1]]), penalty=1e-4
        )
