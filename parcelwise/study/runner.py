"""The study from source tables to final readout, as stages that can be stored and resumed."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, replace
from functools import partial, wraps
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from parcelwise.fitted import Fitted, get_model_versions
from parcelwise.operators import evaluation
from parcelwise.operators.binning import Bands
from parcelwise.operators.columns import select_columns
from parcelwise.operators.missing import null_counts, to_presence_flags
from parcelwise.operators.outliers import Fences
from parcelwise.operators.sampling import (
    SPLIT_COLUMN,
    SPLITS,
    TEST,
    TRAIN,
    VALIDATE,
    filter_splits,
    split_by_key,
)
from parcelwise.operators.statistics import one_way_anova, shape
from parcelwise.session import run_concurrently
from parcelwise.sources.jdbc import Database
from parcelwise.sources.literals import create_small_df
from parcelwise.sources.tables import (
    LOOKUPS,
    PARCELS,
    SALES,
    compute_source_fingerprint,
)
from parcelwise.sources.versions import Versions
from parcelwise.sources.workspace import Workspace, materialize
from parcelwise.study import settings
from parcelwise.study.extract import Sources, build_extract
from parcelwise.study.modelling import ErrorModels
from parcelwise.study.preparation import (
    HomeBands,
    HomeImputer,
    add_month_and_age,
    clean_extract,
    prepare_sets,
)
from parcelwise.study.segments import Segmenter, profile_segments
from parcelwise.study.settings import FINAL_MODEL, INLIER_RANGES, SALE_ID, TARGET

log = logging.getLogger(__name__)

AnyFit = TypeVar("AnyFit", bound=Fitted)

# The stages that can be stored, each after those that it needs.
STAGES = (
    "extract",
    "cleaned",
    "prepared",
    "set_sizes",
    "hypothesis_tests",
    "imputer",
    "filled",
    "nulls_left",
    "segmenter",
    "segments",
    "cluster_profile",
    "models",
    "feature_ranks",
    "predictions",
    "model_comparison",
    "test_predictions",
    "final_readout",
)


def stage(compute: Callable[[Study], object]) -> property:
    """A property that is computed once, even if several threads ask for it. They all share its result or error."""

    @wraps(compute)
    def result(study: Study) -> object:
        own = Future()
        outcome = study.outcomes.setdefault(compute.__name__, own)
        if outcome is own:
            try:
                own.set_result(compute(study))
                log.info("stage %s is ready", compute.__name__)
            except BaseException as error:
                own.set_exception(error)
        return outcome.result()

    return property(result)


class Study:
    """One run of the study. Each stage is an attribute, computed when first used.

    The stages named in ``store`` are written under ``output_dir``, each with a stamp of its source files. With
    ``resume``, a finished stage that has the present stamp is reused, and nothing before it is computed. Sources
    that have vanished, and the tables of a database, count as unchanged. Everything is fitted on the train set only.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | Database,
        output_dir: str | None = None,
        store: Collection[str] = STAGES,
        resume: bool = False,
    ):
        _check_stages(store)
        self.spark = spark
        self.workspace = Workspace(spark, output_dir)
        self.outcomes: dict[str, Future] = {}
        self._source = source
        self._store = store
        self._resume = resume

    def run(self, until: str = STAGES[-1]) -> Study:
        """Store the stages up to ``until``. Each waits only for those that it needs, so some run side by side."""
        _check_stages([until])
        wanted = [
            name for name in STAGES[: STAGES.index(until) + 1] if name in self._store
        ]
        run_concurrently(self.spark, [partial(getattr, self, name) for name in wanted])
        return self

    @stage
    def origin(self) -> str | None:
        """The kind of study and the state of its source, as recorded with each stored stage."""
        if isinstance(self._source, Database):
            # The address may hold a password.
            stamp = hashlib.sha256(self._source.url.encode()).hexdigest()
        else:
            stamp = compute_source_fingerprint(
                self.spark, self._source, [PARCELS, SALES, *LOOKUPS]
            )
        return (
            f"{type(self).__name__}: {stamp}"
            if stamp
            else self.workspace.table("extract").origin()
        )

    @stage
    def extract(self) -> DataFrame:
        """Each single-family parcel with its latest sale. Opening the sources checks their tables and columns."""

        def compute() -> DataFrame:
            sources = Sources.read(self.spark, self._source)
            if "extract" not in self._store:
                # Cleaning asks only whether a parcel has a zoning note, so the long text need not be joined.
                sources = replace(
                    sources,
                    parcels=to_presence_flags(sources.parcels, ["propertyzoningdesc"]),
                )
            return build_extract(sources)

        return self._table("extract", compute)

    @stage
    def cleaned(self) -> DataFrame:
        """The extract's usable rows, with the study's columns."""
        return self._table("cleaned", lambda: clean_extract(self.extract))

    @stage
    def prepared(self) -> DataFrame:
        """The trimmed train, validate and test sets."""
        return self._table(
            "prepared", lambda: self._prepare(self.cleaned), [SPLIT_COLUMN], reused=True
        )

    @stage
    def set_sizes(self) -> DataFrame:
        """Each prepared set's row and column counts."""
        return self._table(
            "set_sizes",
            lambda: shape(self.prepared, [SPLIT_COLUMN], uncounted=[SALE_ID]),
        )

    @stage
    def bands(self) -> HomeBands:
        """The eras and size bands."""
        return HomeBands()

    @stage
    def hypothesis_tests(self) -> DataFrame:
        """Whether the error differs by sale month, size band or era, on train."""

        def compute() -> DataFrame:
            train = self.bands.transform(filter_splits(self.prepared, TRAIN))
            tests = one_way_anova(train, [TARGET], settings.TESTED_FACTORS)
            return tests.drop("measure").withColumn(
                "significant", col("p_value") < settings.SIGNIFICANCE_LEVEL
            )

        return self._table("hypothesis_tests", compute)

    @stage
    def imputer(self) -> HomeImputer:
        """The chained regressions that fill missing measures."""
        return self._fit(
            "imputer",
            HomeImputer,
            lambda: HomeImputer.fit(filter_splits(self.prepared, TRAIN)),
        )

    @stage
    def filled(self) -> DataFrame:
        """The three sets with their measures filled."""
        return self._table(
            "filled",
            lambda: self.imputer.transform(self.prepared),
            [SPLIT_COLUMN],
            reused=True,
        )

    @stage
    def nulls_left(self) -> DataFrame:
        """The nulls per column that filling leaves in validate and test."""
        return self._table(
            "nulls_left",
            lambda: null_counts(
                filter_splits(self.filled, VALIDATE, TEST), [SPLIT_COLUMN]
            ),
        )

    @stage
    def segmenter(self) -> Segmenter:
        """The three clusterings."""
        return self._fit(
            "segmenter",
            Segmenter,
            lambda: Segmenter.fit(filter_splits(self.filled, TRAIN), self.bands),
        )

    @stage
    def segments(self) -> DataFrame:
        """The filled sets with their bands and cluster ids."""
        return self._table(
            "segments", lambda: self.segmenter.transform(self.filled), [SPLIT_COLUMN]
        )

    @stage
    def cluster_profile(self) -> DataFrame:
        """What characterizes each cluster, on train."""
        return self._table(
            "cluster_profile",
            lambda: profile_segments(filter_splits(self.segments, TRAIN)),
        )

    @stage
    def models(self) -> ErrorModels:
        """The selected features and the models fitted on them."""
        return self._fit(
            "models",
            ErrorModels,
            lambda: ErrorModels.fit(
                filter_splits(self.segments, TRAIN), self.segmenter.indicators()
            ),
        )

    @stage
    def feature_ranks(self) -> DataFrame:
        """Each cluster indicator's rank by elimination, with its cluster's characteristic."""

        def compute() -> DataFrame:
            rows = [
                (*ranked, position)
                for position, ranked in enumerate(self.models.ranks.items(), start=1)
            ]
            ranks = create_small_df(
                self.spark, rows, "feature string, ranking int, position int"
            )
            labels = self.cluster_profile.selectExpr(
                "concat(clustering, '_', cluster_id) AS feature", "characteristic"
            )
            return ranks.join(labels, "feature").select(
                "feature", "ranking", "characteristic", "position"
            )

        return self._table("feature_ranks", compute)

    @stage
    def predictions(self) -> DataFrame:
        """The actual error beside the baseline's and every model's prediction, on train and validate."""
        return self._table(
            "predictions",
            lambda: self._predict([TRAIN, VALIDATE], list(self.models.models)),
        )

    @stage
    def test_predictions(self) -> DataFrame:
        """The actual error beside the final model's prediction, on test."""
        return self._table(
            "test_predictions", lambda: self._predict([TEST], [FINAL_MODEL])
        )

    @stage
    def model_comparison(self) -> DataFrame:
        """RMSE and R squared of the baseline and each model, on train and validate."""

        def compute() -> DataFrame:
            return evaluation.compare_models(
                self.predictions, TARGET, list(self.models.models), [TRAIN, VALIDATE]
            )

        return self._table("model_comparison", compute)

    @stage
    def final_readout(self) -> DataFrame:
        """The final model's RMSE on all three sets, against the baseline's."""

        def compute() -> DataFrame:
            scored = self.test_predictions.union(
                select_columns(self.predictions, self.test_predictions.columns)
            )
            return evaluation.final_readout(scored, TARGET, FINAL_MODEL)

        return self._table("final_readout", compute)

    def overview(self) -> DataFrame:
        """Row and column counts from the extract down to the three sets, with the final model's RMSE on each set."""
        tables = {
            "extract": self.extract,
            "clean": self.cleaned,
            "trimmed": self.prepared,
        }
        tables |= {split: filter_splits(self.prepared, split) for split in SPLITS}
        *counts, readout = run_concurrently(
            self.spark,
            [*(df.count for df in tables.values()), self.final_readout.collect],
        )
        rmse = {line.label: line.rmse for line in readout}
        rows = [
            (
                name,
                count,
                len(set(df.columns) - {SALE_ID, SPLIT_COLUMN}),
                rmse.get(evaluation.SPLIT_LABELS.get(name)),
            )
            for (name, df), count in zip(tables.items(), counts)
        ]
        return create_small_df(
            self.spark,
            rows,
            "stage string, row_count bigint, column_count int, rmse double",
        )

    def _prepare(self, cleaned: DataFrame) -> DataFrame:
        return prepare_sets(cleaned)

    def _predict(self, splits: Sequence[str], models: Sequence[str]) -> DataFrame:
        labelled = filter_splits(self.segments, *splits).where(f"{TARGET} IS NOT NULL")
        return select_columns(
            self.models.transform(labelled, models),
            [SALE_ID, SPLIT_COLUMN, TARGET, *models],
        )

    def _table(
        self,
        name: str,
        compute: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
        reused: bool = False,
    ) -> DataFrame:
        if name not in self._store:
            return (
                Workspace(self.spark).write(name, compute(), partition_by)
                if reused
                else compute()
            )
        table = self.workspace.table(name)
        self._ensure(table, lambda: table.write(compute(), partition_by))
        return table.read()

    def _fit(self, name: str, kind: type[AnyFit], fit: Callable[[], AnyFit]) -> AnyFit:
        if name not in self._store:
            return fit()
        path = self.workspace.path(name)
        self._ensure(
            get_model_versions(self.spark, path), lambda: fit().save(self.spark, path)
        )
        return kind.load(self.spark, path)

    def _ensure(self, versions: Versions, write: Callable[[], object]) -> None:
        if not (self._resume and self.origin and versions.origin() == self.origin):
            origin = self.origin
            write()
            versions.record_origin(origin)


class HighValueStudy(Study):
    """The study of the homes that the main one leaves out for being worth too much.

    The fixed ranges and size bands describe ordinary homes and would discard or lump together most of
    these. Fences and size quartiles are learned from this population's own train set instead.
    """

    @stage
    def bands(self) -> HomeBands:
        """The usual eras, extended to any year, and this population's size quartiles."""
        sizes = Bands.fit(
            filter_splits(self.prepared, TRAIN),
            settings.SIZE_BINS.column,
            open_ended=True,
        )
        return HomeBands(replace(settings.ERA_BINS, open_ended=True), sizes)

    def _prepare(self, cleaned: DataFrame) -> DataFrame:
        valuable = cleaned.where(col("home_value") > INLIER_RANGES["home_value"][1])
        homes = materialize(split_by_key(add_month_and_age(valuable), "parcel_id"))
        learned = Fences.fit(filter_splits(homes, TRAIN), list(INLIER_RANGES))
        # Equal quartiles, as in a room count, would make an outlier of every other value.
        fences = Fences(
            {
                name: fence
                for name, fence in learned.by_column.items()
                if fence.q1 != fence.q3
            }
        )
        return fences.save(self.spark, self.workspace.path("fences")).trim(homes)


@dataclass(frozen=True)
class SavedStudy:
    """What a finished study needs in order to score new homes. It holds no training row."""

    imputer: HomeImputer
    segmenter: Segmenter
    models: ErrorModels

    STAGES = ("imputer", "segmenter", "models")

    @classmethod
    def load(cls, spark: SparkSession, study_dir: str) -> SavedStudy:
        """Load the fits from the output folder of a run that stored ``SavedStudy.STAGES``."""
        paths = map(Workspace(spark, study_dir).path, cls.STAGES)
        return cls(
            *(
                kind.load(spark, path)
                for kind, path in zip((HomeImputer, Segmenter, ErrorModels), paths)
            )
        )

    def score(self, homes: DataFrame) -> DataFrame:
        """Fill and segment cleaned homes that have their month and age, and add the final model's ``prediction``."""
        segments = self.segmenter.transform(self.imputer.fill_unseen(homes))
        return self.models.transform(segments, [FINAL_MODEL]).withColumnRenamed(
            FINAL_MODEL, "prediction"
        )


def _check_stages(stages: Collection[str]) -> None:
    unknown = [name for name in stages if name not in STAGES]
    if unknown:
        raise ValueError(f"no such stages: {', '.join(unknown)}")
