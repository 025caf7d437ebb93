"""Clean the extract and prepare the training, validation and test sets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from parcelwise.fitted import Fitted
from parcelwise.functions.dates import month_name, quarter_flags, quarter_of_month_name
from parcelwise.functions.expressions import array_of, count_true
from parcelwise.functions.numeric import age_in_year
from parcelwise.functions.text import code_text, recode
from parcelwise.models.imputation import ChainedImputer, PatternSums
from parcelwise.operators.binning import Bands
from parcelwise.operators.columns import select_renamed, with_expressions
from parcelwise.operators.filters import (
    filter_at_least,
    filter_in_range,
    is_out_of_range,
)
from parcelwise.operators.missing import ValueCounts, keep_dense_rows, to_presence_flags
from parcelwise.operators.outliers import Fences
from parcelwise.operators.sampling import (
    TEST,
    TRAIN,
    VALIDATE,
    filter_splits,
    split_by_key,
)
from parcelwise.study import settings
from parcelwise.study.settings import INLIER_RANGES, SALE_ID, STUDY_COLUMNS


def clean_extract(extract: DataFrame) -> DataFrame:
    """Drop sparse rows and homes below the minimum living area, then select, rename and cast the study columns.

    Row completeness is measured over all non-sparse extract columns, including those the study does not use.
    """
    column_mapping = {SALE_ID: SALE_ID, **STUDY_COLUMNS}
    unused = [name for name in extract.columns if name not in column_mapping]
    # Rename before filtering, or Spark infers filter constraints for every combination of old and new names.
    renamed = select_renamed(
        to_presence_flags(extract, unused), column_mapping | dict(zip(unused, unused))
    )
    materialized, counts = ValueCounts.while_storing(renamed, exclude=[SALE_ID])
    dense_columns = counts.columns_missing_at_most(
        settings.MAX_MISSING_FRACTION_PER_COLUMN
    )
    dense_rows = keep_dense_rows(
        materialized, settings.MIN_NON_NULL_FRACTION_PER_ROW, dense_columns
    )
    homes = filter_at_least(
        dense_rows.drop(*unused), "living_sq_feet", settings.MIN_LIVING_AREA
    )
    return homes.withColumns(
        {
            "parcel_id": col("parcel_id").cast("string"),
            "blockgroup_assignment": code_text("blockgroup_assignment"),
            "county_by_fips": recode(
                "county_by_fips",
                settings.COUNTY_NAMES,
                otherwise=code_text("county_by_fips"),
            ),
        }
    )


def add_month_and_age(cleaned: DataFrame) -> DataFrame:
    """Replace the sale date with its month name and add the home's age in the study year."""
    with_month = cleaned.withColumn(
        "transaction_month", month_name("transaction_date")
    ).drop("transaction_date")
    return with_month.withColumn(
        "home_age", age_in_year(settings.STUDY_YEAR, "year_built")
    )


def prepare_sets(cleaned: DataFrame) -> DataFrame:
    """Add month and age, remove outliers and split by parcel so that tied sales stay in the same split."""
    return split_by_key(
        filter_in_range(add_month_and_age(cleaned), INLIER_RANGES), "parcel_id"
    )


def review_ranges(cleaned: DataFrame) -> DataFrame:
    """Report the null count, fitted outlier fences and out-of-range count for each column in ``INLIER_RANGES``.

    ``sole_cause`` counts the rows excluded only by that column's range, which widening the range would recover.
    """
    homes = add_month_and_age(cleaned)
    fences = Fences.fit(homes, list(INLIER_RANGES))
    violations = {
        name: is_out_of_range(name, bounds) for name, bounds in INLIER_RANGES.items()
    }
    stats_expr = array_of(
        f"named_struct('column_name', '{name}', 'null_count', count_if({name} IS NULL), "
        f"'outside_range', count_if({predicate}), 'sole_cause', count_if({predicate} AND broken_ranges = 1))"
        for name, predicate in violations.items()
    )
    range_stats = with_expressions(
        homes, {"broken_ranges": count_true(violations.values())}
    ).selectExpr(f"inline({stats_expr})")
    return range_stats.join(fences.report(homes), "column_name").selectExpr(
        "column_name",
        "null_count",
        "lower_bound",
        "upper_bound",
        "lower_outliers + upper_outliers AS outside_fences",
        "outside_range",
        "sole_cause",
    )


@dataclass(frozen=True)
class HomeBands(Fitted):
    """The construction era and living area bins used by a study."""

    eras: Bands = settings.ERA_BINS
    sizes: Bands = settings.SIZE_BINS

    def transform(self, homes: DataFrame) -> DataFrame:
        """Add each home's era and size bin labels."""
        return homes.withColumns(
            {
                "home_age_binned": self.eras.label(),
                "living_sqfeet_binned": self.sizes.label(),
            }
        )


def add_quarters(homes: DataFrame) -> DataFrame:
    """Add the sale's calendar quarter and its indicator columns."""
    with_quarter = homes.withColumn(
        "transaction_quarter", quarter_of_month_name("transaction_month")
    )
    return with_quarter.withColumns(quarter_flags("transaction_quarter"))


@dataclass(frozen=True)
class HomeImputer(Fitted):
    """Two chained imputers fitted on the training set.

    One imputes the training set itself. The other imputes unseen homes and excludes ``home_value``.
    """

    for_train: ChainedImputer
    for_unseen: ChainedImputer

    @classmethod
    def fit(cls, train: DataFrame) -> HomeImputer:
        """Fit both imputers from statistics computed once on the unimputed training set."""
        sums = PatternSums.measure(
            _cast_block_group_to_double(train), settings.IMPUTED_COLUMNS
        )
        return cls(
            ChainedImputer.from_sums(sums),
            ChainedImputer.from_sums(sums.without("home_value")),
        )

    def fill_unseen(self, homes: DataFrame) -> DataFrame:
        """Impute missing values with the imputer used for the validation and test sets."""
        return self.for_unseen.transform(_cast_block_group_to_double(homes))

    def transform(self, prepared: DataFrame) -> DataFrame:
        """Impute missing values in all three splits, each with its corresponding imputer."""
        train = self.for_train.transform(
            _cast_block_group_to_double(filter_splits(prepared, TRAIN))
        )
        return train.unionByName(
            self.fill_unseen(filter_splits(prepared, VALIDATE, TEST))
        )


def _cast_block_group_to_double(homes: DataFrame) -> DataFrame:
    return with_expressions(
        homes, {"blockgroup_assignment": "CAST(blockgroup_assignment AS double)"}
    )
