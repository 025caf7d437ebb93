"""Small, immutable fitted models that are persisted as human-readable JSON."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import fields
from typing import ClassVar, Self

from pyspark.sql import SparkSession

from parcelwise.sources.versions import Versions

_KIND_KEY = "$kind"
_MODEL_FILE = "model.json"


class Fitted:
    """Base class for frozen dataclasses of fitted parameters. Fields are JSON values or other ``Fitted`` objects."""

    _kinds: ClassVar[dict[str, type[Fitted]]] = {}

    def __init_subclass__(cls) -> None:
        Fitted._kinds[cls.__name__] = cls

    def to_json(self) -> str:
        """Serialize the model to JSON. Doubles keep full precision, so a reloaded model gives the same results."""
        return json.dumps(self, default=_as_document, indent=1)

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialize a model from the output of ``to_json``."""
        model = json.loads(text, object_hook=_from_document)
        if not isinstance(model, cls):
            raise ValueError(
                f"expected a saved {cls.__name__}, found {type(model).__name__}"
            )
        return model

    def save(self, spark: SparkSession, path: str) -> Self:
        """Save the model as the latest version under ``path``."""
        get_model_versions(spark, path).publish(self.to_json())
        return self

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model version under ``path``."""
        versions = get_model_versions(spark, path)
        return cls.from_json(versions.description(versions.require_latest()))

    @classmethod
    def load_or_fit(
        cls, spark: SparkSession, path: str, fit: Callable[[], Self]
    ) -> Self:
        """Load the model saved under ``path``; if there is none, first call ``fit`` and save its result."""
        if not get_model_versions(spark, path).latest():
            fit().save(spark, path)
        return cls.load(spark, path)


def get_model_versions(spark: SparkSession, path: str) -> Versions:
    """Return the version store for the model saved under ``path``."""
    return Versions(spark, path, _MODEL_FILE)


def _as_document(value: object) -> dict:
    if not isinstance(value, Fitted):
        raise TypeError(f"a {type(value).__name__} cannot be saved in a fit")
    return {
        _KIND_KEY: type(value).__name__,
        **{field.name: getattr(value, field.name) for field in fields(value)},
    }


def _from_document(document: dict) -> object:
    return (
        Fitted._kinds[document.pop(_KIND_KEY)](**document)
        if _KIND_KEY in document
        else document
    )
