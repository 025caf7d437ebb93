"""Tests for the CLI, MLlib pipeline stages and running every job on empty tables."""

from __future__ import annotations

import math

import pyarrow as pa
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler

from parcelwise import (
    ChainedImputer,
    Fences,
    FitStage,
    Indicators,
    Scaler,
    Workspace,
    cli,
)
from parcelwise.plans.catalog import JOBS
from parcelwise.sources.tables import COLUMN_TYPES
from tests.helpers import JobResultCache, copy_sources, make_df, rows

# Expected row counts for reports that emit one row per column, model, term or trial, regardless of the input.
FIXED_REPORT_ROWS = {
    "error_report": 5,
    "null_profile": 28,
    "join_match_report": 8,
    "range_review": 8,
    "run_whole_study": 6,
    "lasso_penalty_search": 6,
    "rfe_ranking": 9,
    "cluster_count_sweep": 9,
    "hypothesis_tests": 3,
    "group_difference_test": 6,
    "feature_correlations": 36,
    "select_k_best": 17,
    **dict.fromkeys(["train_and_compare_models", "high_value_homes_study"], 12),
    **dict.fromkeys(
        ["quantiles", "approx_quantiles", "iqr_bounds", "approx_iqr_bounds"], 13
    ),
    **dict.fromkeys(["linear_regression", "lasso_regression", "tweedie_regression"], 7),
    **dict.fromkeys(["final_model_readout", "split_rmse_report"], 4),
}


def test_cli_passes_arguments_to_job(spark, tiny_dir, tmp_path):
    def run_job(job, *assignments):
        cli.main(
            [
                job,
                "--source",
                tiny_dir,
                "--output",
                str(tmp_path),
                *(f"--set={arg}" for arg in assignments),
            ]
        )
        return Workspace(spark, tmp_path / job).read("result")

    assert run_job("rfe_ranking", "keep=5").where("ranking = 1").count() == 5
    bounds = run_job("approx_iqr_bounds", "k=3").collect()
    assert all(row.upper_bound == row.q3 + 3 * (row.q3 - row.q1) for row in bounds)
    pruned_df = run_job(
        "prepare_table", "remove=fips,yearbuilt", "per_column=0", "per_row=0"
    )
    kept_columns = set(pruned_df.first().kept_columns.split(","))
    assert {"taxamount", "poolcnt"} <= kept_columns and not {
        "fips",
        "yearbuilt",
    } & kept_columns


@pytest.mark.parametrize(
    ("assignment", "complaint"),
    [("width=3", "it has k"), ("k=wide", "k: could not convert")],
)
def test_cli_reports_invalid_argument(assignment, complaint):
    with pytest.raises(SystemExit, match=complaint):
        cli.main(["iqr_bounds", "--source", "unused", "--set", assignment])


def test_cli_reports_missing_source_table(spark, tmp_path):
    with pytest.raises(SystemExit, match="source table model_scores"):
        cli.main(["histogram", "--source", str(tmp_path)])


def test_cli_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    described_jobs = {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.endswith(".")
    }
    assert described_jobs >= JOBS.keys()


def test_fit_stages_round_trip_through_saved_pipeline_model(spark, tmp_path):
    df = make_df(
        spark,
        a=[1.0, 2.0, None, 4.0, 99.0],
        b=[2.0, 4.0, 6.0, 8.0, None],
        kind=list("xyxyx"),
    )
    stages = [
        FitStage(stage_cls.fit, columns=["a", "b"])
        for stage_cls in (Fences, ChainedImputer, Scaler)
    ]
    stages.append(FitStage(Indicators.fit, columns=["kind"]))
    stages.append(VectorAssembler(inputCols=["a", "b", "kind_x"], outputCol="v"))
    model = Pipeline(stages=stages).fit(df)
    model.save(str(tmp_path / "model"))
    assert rows(PipelineModel.load(str(tmp_path / "model")).transform(df)) == rows(
        model.transform(df)
    )
    assert sum(row.v[0] for row in model.transform(df).collect()) == pytest.approx(0)


def no_rows(table: pa.Table) -> pa.Table:
    return table.slice(0, 0)


@pytest.fixture(scope="module")
def empty_runs(spark, tiny_dir, tmp_path_factory, selected_jobs) -> JobResultCache:
    empty_dir = copy_sources(
        tiny_dir,
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(COLUMN_TYPES, no_rows),
    )
    return JobResultCache(spark, empty_dir).run(selected_jobs)


@pytest.mark.parametrize("job_name", JOBS)
def test_empty_tables_produce_empty_results_or_zero_counts(empty_runs, job_name):
    assert empty_runs.result(job_name).num_rows == FIXED_REPORT_ROWS.get(job_name, 0)
    for row in empty_runs.result(job_name).to_pylist():
        counts = [
            row[column]
            for column in ("row_count", "value_count", "null_count")
            if column in row
        ]
        assert set(counts) <= {0}
        assert not any(
            isinstance(value, float) and math.isnan(value) for value in row.values()
        )
