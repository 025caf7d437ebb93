"""Registry of jobs by name, built from the public functions of the job modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from parcelwise.plans import (
    acquisition,
    exchange,
    exploration,
    features,
    fitting,
    homes,
    quality,
    scorecards,
    screening,
    steps,
    streams,
)

_MODULES = (
    acquisition,
    homes,
    exchange,
    quality,
    screening,
    features,
    fitting,
    exploration,
    scorecards,
    streams,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
