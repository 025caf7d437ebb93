"""Spark jobs for analyzing home-value estimation error, and the DataFrame operators they use."""

from parcelwise.models.clustering import Clustering
from parcelwise.models.imputation import ChainedImputer
from parcelwise.models.regression import Design, Regression
from parcelwise.models.stages import FitStage
from parcelwise.operators.binning import Bands
from parcelwise.operators.encoding import Indicators
from parcelwise.operators.outliers import Fences
from parcelwise.operators.scaling import Scaler
from parcelwise.session import build_session
from parcelwise.sources.jdbc import Database
from parcelwise.sources.workspace import Workspace
from parcelwise.study.runner import HighValueStudy, SavedStudy, Study

__version__ = "0.1.0"

__all__ = [
    "Bands",
    "ChainedImputer",
    "Clustering",
    "Database",
    "Design",
    "Fences",
    "FitStage",
    "HighValueStudy",
    "Indicators",
    "Regression",
    "SavedStudy",
    "Scaler",
    "Study",
    "Workspace",
    "build_session",
]
