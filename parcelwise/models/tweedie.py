"""Tweedie regression with a log link, for positive and skewed targets.

MLlib fits this model by Fisher scoring, which takes about thirty passes when the target has outliers. Newton's
method with the exact Hessian of the deviance takes about five, each a single aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from parcelwise.functions.expressions import measured, number
from parcelwise.models import solvers
from parcelwise.models.moments import compute_gram_matrix
from parcelwise.models.regression import Design, Regression
from parcelwise.operators.columns import select_columns, with_expressions
from parcelwise.operators.filters import drop_incomplete_rows
from parcelwise.sources.workspace import materialize

# Newton's method converges quadratically, so the error remaining after a step this small is negligible.
_STEP_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100


def fit_tweedie(
    train_df: DataFrame, features: Sequence[str], target: str, power: float = 1.5
) -> Regression:
    """Minimize the unpenalized Tweedie deviance over rows with no missing features and a positive target.

    ``power`` ranges from 1 (Poisson) to 2 (gamma). For power 0, which allows negative targets, use ``Design.ridge``.
    """
    if not 1 <= power <= 2:
        raise ValueError("power must be from 1 to 2")
    valid_df = drop_incomplete_rows(train_df, features).where(f"{measured(target)} > 0")
    fit_df = materialize(select_columns(valid_df, [*features, target]))
    log_target_df = with_expressions(fit_df, {target: f"ln({measured(target)})"})
    model = replace(
        Design.measure(log_target_df, features, target).least_squares(), log_link=True
    )
    if model.intercept is None:
        return model

    step = np.zeros(len(features) + 1)
    best_grad_norm = np.inf
    for _ in range(_MAX_ITERATIONS):
        derivatives = _hessian_and_gradient(
            fit_df, _apply_step(model, step), target, power
        )
        grad_norm = np.linalg.norm(derivatives[:-1, -1])
        if grad_norm < best_grad_norm:
            model = _apply_step(model, step)
            best_grad_norm = grad_norm
            step = -solvers.least_squares(derivatives)
        else:
            step /= 2
        if np.abs(step).max() < _STEP_TOLERANCE:
            return _apply_step(model, step)
    raise ArithmeticError(
        f"the Tweedie fit did not converge in {_MAX_ITERATIONS} passes"
    )


def _apply_step(model: Regression, step: np.ndarray) -> Regression:
    intercept, *coefficients = ([model.intercept, *model.coefficients] + step).tolist()
    return replace(model, intercept=intercept, coefficients=coefficients)


def _hessian_and_gradient(
    df: DataFrame, model: Regression, target: str, power: float
) -> np.ndarray:
    """Return the deviance Hessian w.r.t. the intercept and coefficients, bordered by the gradient (last column)."""
    terms = {
        "_rising": f"pow(_mean, {number(2 - power)})",
        "_falling": f"{measured(target)} * pow(_mean, {number(1 - power)})",
    }
    sqrt_curvature = (
        f"sqrt({number(2 - power)} * _rising + {number(power - 1)} * _falling)"
    )
    weighted_df = with_expressions(
        with_expressions(model.transform(df, "_mean"), terms),
        {"_weight": sqrt_curvature},
    )
    inputs = [
        f"_weight * {value}"
        for value in ["1", *map(model.scaler.scaled, model.scaler.columns)]
    ]
    return compute_gram_matrix(
        weighted_df, [*inputs, "(_rising - _falling) / _weight"]
    )[1:, 1:]
