"""Adapters for using this package's models as stages in MLlib pipelines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from parcelwise.fitted import Fitted


class FittedStage(Model, DefaultParamsReadable, DefaultParamsWritable):
    """An MLlib model that delegates to a fitted model's ``transform``. Supports standard MLlib persistence."""

    state = Param(Params._dummy(), "state", "the fit, as JSON", TypeConverters.toString)

    @property
    def fitted(self) -> Fitted:
        """The wrapped model, deserialized from ``state``."""
        return Fitted.from_json(self.getOrDefault(self.state))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fitted.transform(dataset)


class FitStage(Estimator):
    """An estimator that calls ``fit_fn(train, **options)``, as in ``FitStage(Scaler.fit, columns=["area"])``."""

    def __init__(self, fit_fn: Callable[..., Fitted], **options):
        super().__init__()
        self._learn, self._options = fit_fn, options

    def _fit(self, dataset: DataFrame) -> FittedStage:
        stage = FittedStage()
        stage.set(stage.state, self._learn(dataset, **self._options).to_json())
        return stage
