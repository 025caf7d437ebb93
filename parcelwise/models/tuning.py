"""Grid search for the regularization penalty using a validation set."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from parcelwise.models.regression import Design, Regression

# Tolerances for treating a coefficient as zero and two validation errors as tied.
NEGLIGIBLE_COEFFICIENT = 1e-6
ERROR_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Trial:
    """The fitted model and metrics for one penalty. An RMSE is None if its dataset is empty."""

    penalty: float
    model: Regression
    train_rmse: float | None
    validate_rmse: float | None

    @property
    def feature_count(self) -> int:
        """The number of features with a non-negligible coefficient."""
        return sum(
            abs(coefficient) > NEGLIGIBLE_COEFFICIENT
            for coefficient in self.model.coefficients
        )


def search_lasso_penalty(
    train: Design, validation: Design, penalties: Sequence[float]
) -> tuple[list[Trial], Trial]:
    """Return one trial per penalty and the first trial with the lowest validation RMSE, without scanning the data."""
    models = [train.lasso(penalty) for penalty in penalties]
    trials = [
        Trial(p, model, train.rmse(model), validation.rmse(model))
        for p, model in zip(penalties, models)
    ]
    scored_trials = [trial for trial in trials if trial.validate_rmse is not None]
    best_rmse = min((trial.validate_rmse for trial in scored_trials), default=None)
    return trials, next(
        (
            trial
            for trial in scored_trials
            if trial.validate_rmse <= best_rmse + ERROR_TIE_TOLERANCE
        ),
        trials[0],
    )
