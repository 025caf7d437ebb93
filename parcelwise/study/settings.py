"""Configuration constants for the study."""

from __future__ import annotations

from datetime import date

from parcelwise.models.clustering import ClusterSpec
from parcelwise.operators.binning import Bands

SALE_ID = "transactionid"
PARCEL_ID = "parcelid"
SALE_DATE = "transactiondate"
TARGET = "logerror"

# Study population: single-family homes last sold by the end of the study year.
STUDY_YEAR = 2017
LAST_DAY = date(STUDY_YEAR, 12, 31)
LAND_USE = "Single Family Residential"

# Cleaning thresholds for dropping sparse columns, sparse rows and homes with too little living area.
MAX_MISSING_FRACTION_PER_COLUMN = 0.20
MIN_NON_NULL_FRACTION_PER_ROW = 0.8
MIN_LIVING_AREA = 50

# Columns selected from the extract, mapped to their names in the study.
STUDY_COLUMNS = {
    "parcelid": "parcel_id",
    "taxvaluedollarcnt": "home_value",
    "logerror": "logerror",
    "bathroomcnt": "bathroom_count",
    "bedroomcnt": "bedroom_count",
    "calculatedfinishedsquarefeet": "living_sq_feet",
    "fips": "county_by_fips",
    "latitude": "latitude",
    "longitude": "longitude",
    "lotsizesquarefeet": "property_sq_feet",
    "propertycountylandusecode": "county_zoning_code",
    "rawcensustractandblock": "blockgroup_assignment",
    "transactiondate": "transaction_date",
    "yearbuilt": "year_built",
}

# County names by FIPS code.
COUNTY_NAMES = {6037: "LA County", 6059: "Orange County", 6111: "Ventura County"}

# Inclusive bounds for each numeric column; homes outside any of them are dropped as outliers.
INLIER_RANGES = {
    "home_value": (-443469.5, 1256382.5),
    "logerror": (-0.12, 0.14),
    "bedroom_count": (1, 5.5),
    "bathroom_count": (0.5, 4.5),
    "living_sq_feet": (-289, 3863),
    "property_sq_feet": (775, 13591),
    "year_built": (1906, 2022),
    "home_age": (1, 110.5),
}

# Bin edges and labels for building era and size.
ERA_BINS = Bands(
    "year_built",
    [1907, 1949, 1959, 1976, 2015],
    ["Early 20th Century", "Mid 20th Century", "Late 20th Century", "New Century"],
)
SIZE_BINS = Bands(
    "living_sq_feet",
    [360, 1241, 1566, 2037, 3855],
    ["360-1241", "1241-1566", "1566-2037", "2037-3855"],
)

# Numeric features that are imputed from one another.
IMPUTED_COLUMNS = (
    "home_value",
    "bathroom_count",
    "bedroom_count",
    "living_sq_feet",
    "latitude",
    "longitude",
    "property_sq_feet",
    "blockgroup_assignment",
    "year_built",
    "home_age",
)

# ANOVA factors tested for an effect on the log error, and the p-value threshold for significance.
TESTED_FACTORS = ("transaction_month", "living_sqfeet_binned", "home_age_binned")
SIGNIFICANCE_LEVEL = 0.05

# The three clusterings of homes, each on one numeric and one categorical feature.
SEGMENTATIONS = {
    "month_clusters": ClusterSpec(9, ("property_sq_feet",), ("transaction_month",)),
    "era_clusters": ClusterSpec(4, ("living_sq_feet",), ("home_age_binned",)),
    "size_clusters": ClusterSpec(4, ("home_age",), ("living_sqfeet_binned",)),
}

# Categorical columns encoded in the modelling tables: before clustering, and alongside the cluster IDs afterwards.
CATEGORICAL_COLUMNS = (
    "transaction_month",
    "home_age_binned",
    "bathroom_count",
    "bedroom_count",
    "county_by_fips",
    "living_sqfeet_binned",
    "transaction_quarter",
)
CATEGORICALS_ENCODED_WITH_CLUSTERS = (
    "transaction_month",
    "county_by_fips",
    "home_age_binned",
    "living_sqfeet_binned",
    "bathroom_count",
    "bedroom_count",
)

# Model hyperparameters. The regularization penalties suit a target with a standard deviation of about 0.05.
NUM_SELECTED_FEATURES = 15
COEFFICIENT_TIE_TOLERANCE = 1e-12
LASSO_PENALTY = 1e-4
TWEEDIE_PENALTY = 1.0
NUM_PRINCIPAL_COMPONENTS = 10
FINAL_MODEL = "polynomial"
