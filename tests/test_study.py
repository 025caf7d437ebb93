"""End-to-end study tests: stage outputs against NumPy, consistency across jobs, resuming and scoring."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from parcelwise.operators.columns import nan_to_null
from parcelwise.plans import homes
from parcelwise.sources.tables import SourceError, read_table
from parcelwise.sources.workspace import Workspace
from parcelwise.study import settings
from parcelwise.study.preparation import clean_extract
from parcelwise.study.runner import STAGES, Study
from parcelwise.study.settings import SEGMENTATIONS
from tests import brute_force
from tests.helpers import JobResultCache, copy_sources, rows, to_pandas

CLUSTERS = list(SEGMENTATIONS)

# Each of these jobs clusters the homes independently, and their results must be consistent.
CLUSTERED_JOBS = (
    "run_whole_study",
    "cluster_segments",
    "cluster_profile",
    "rank_cluster_features",
    "train_and_compare_models",
    "final_model_readout",
    "score_with_saved_study",
)


def index_by_sale_id(df: pd.DataFrame) -> pd.DataFrame:
    return df.set_index("transactionid").sort_index()


@pytest.fixture(scope="module")
def segments(sample_runs, result_of) -> pd.DataFrame:
    sample_runs.run(CLUSTERED_JOBS)
    return index_by_sale_id(result_of("cluster_segments"))


@pytest.fixture(scope="module")
def labelled(segments) -> pd.DataFrame:
    return pd.get_dummies(segments.dropna(subset="logerror"), columns=CLUSTERS)


def test_cleaning_error_names_missing_column(spark):
    with pytest.raises(ValueError, match="yearbuilt"):
        clean_extract(spark.range(1))


def test_train_and_holdout_splits_use_separate_chained_imputers(result_of):
    prepared = index_by_sale_id(result_of("prepare_homes")).astype(
        {"blockgroup_assignment": float}
    )
    imputed = index_by_sale_id(result_of("impute_homes"))
    is_train = prepared["split_name"] == "train"
    columns = list(settings.IMPUTED_COLUMNS)
    for mask, input_cols in ((is_train, columns), (~is_train, columns[1:])):
        expected = brute_force.impute_chained(
            prepared.loc[is_train, input_cols], prepared.loc[mask, input_cols]
        )
        assert (
            np.abs(
                (imputed.loc[mask, input_cols] - expected) / prepared[input_cols].std()
            )
            .to_numpy()
            .max()
            < 1e-2
        )
    assert imputed.loc[~is_train, "home_value"].equals(
        prepared.loc[~is_train, "home_value"]
    )
    assert imputed[columns].where(prepared[columns].notna()).equals(prepared[columns])
    assert (
        imputed["filled_count"]
        == imputed[columns].count(axis=1) - prepared[columns].count(axis=1)
    ).all()


def test_nulls_remain_only_in_non_imputed_columns(result_of):
    cols_with_nulls = set(
        result_of("impute_holdout").query("null_count > 0")["column_name"]
    )
    assert cols_with_nulls & set(settings.IMPUTED_COLUMNS) == {"home_value"}


@pytest.mark.parametrize("name", CLUSTERS)
def test_homes_are_assigned_to_nearest_train_centroid(segments, name):
    num_clusters, (numeric_col,), (category_col,) = SEGMENTATIONS[name]
    is_train = (segments["split_name"] == "train").to_numpy()
    labels = segments[name].to_numpy()
    scaled = (segments[numeric_col] - segments[numeric_col][is_train].min()) / np.ptp(
        segments[numeric_col][is_train]
    )
    levels = segments[category_col][is_train].dropna().unique()
    points = np.column_stack(
        [scaled, *(segments[category_col] == level for level in levels)]
    )
    centroids = brute_force.cluster_means(points[is_train], labels[is_train])
    assert set(labels[is_train]) == set(labels) == set(range(num_clusters))
    assert (
        brute_force.squared_distances(points, centroids).argmin(axis=1) == labels
    ).mean() >= 0.995
    total_sum_of_squares = (
        (points[is_train] - points[is_train].mean(axis=0)) ** 2
    ).sum()
    assert (
        (points - centroids[labels])[is_train] ** 2
    ).sum() <= 0.2 * total_sum_of_squares


def test_cluster_profile_matches_cluster_assignments(result_of, segments):
    train = segments.query("split_name == 'train'")
    assert len(result_of("cluster_profile")) == 17
    for row in result_of("cluster_profile").itertuples():
        members = train[train[row.clustering] == row.cluster_id]
        categories = members[SEGMENTATIONS[row.clustering].categories[0]]
        assert (row.row_count, row.characteristic) == (
            len(members),
            categories.mode().min(),
        )
        assert row.share == pytest.approx((categories == row.characteristic).mean())
        assert row.mean_logerror == pytest.approx(members["logerror"].mean())


def test_clusters_and_non_imputed_categories_are_stored_one_hot_encoded(
    spark, source_dir, tmp_path, result_of, segments
):
    def encode_as_bit_strings(df, columns):
        train = df.query("split_name == 'train'")
        levels = [
            (name, level)
            for name in columns
            for level in sorted(train[name].dropna().unique())
        ]
        return [
            "".join(row)
            for row in np.where(
                [df[name] == level for name, level in levels], "1", "0"
            ).T
        ]

    result = index_by_sale_id(
        to_pandas(homes.one_hot_clusters(spark, source_dir, tmp_path))
    )
    non_imputed = index_by_sale_id(result_of("prepare_homes")).combine_first(
        index_by_sale_id(result_of("bin_homes"))
    )
    assert result[CLUSTERS].equals(segments[CLUSTERS])
    assert result["cluster_bits"].tolist() == encode_as_bit_strings(segments, CLUSTERS)
    assert result["category_bits"].tolist() == encode_as_bit_strings(
        non_imputed, settings.CATEGORICALS_ENCODED_WITH_CLUSTERS
    )
    stored_dtypes = dict(Workspace(spark, tmp_path).read("encoded").dtypes)
    assert (
        stored_dtypes["month_clusters_8"]
        == stored_dtypes["county_by_fips_LA_County"]
        == "boolean"
    )
    assert stored_dtypes["home_value"] == "double"
    assert not stored_dtypes.keys() & {
        *CLUSTERS,
        *settings.CATEGORICALS_ENCODED_WITH_CLUSTERS,
    }


def test_cluster_features_are_ranked_by_elimination(result_of, labelled):
    train = labelled.query("split_name == 'train'")
    ranks = result_of("rank_cluster_features").sort_values("position")
    expected = brute_force.elimination_ranks(
        train.filter(like="_clusters_"), train["logerror"], keep=15, tie=1e-12
    )
    assert list(zip(ranks["ranking"], ranks["feature"])) == sorted(
        (rank, name) for name, rank in expected.items()
    )
    profile_rows = result_of("cluster_profile").itertuples()
    profile = {
        f"{row.clustering}_{row.cluster_id}": row.characteristic for row in profile_rows
    }
    assert dict(zip(ranks["feature"], ranks["characteristic"])) == profile


def test_models_are_compared_on_selected_features(result_of, labelled):
    metrics = (
        result_of("train_and_compare_models")
        .set_index(["split_name", "model"])
        .sort_index()
    )
    train = labelled.query("split_name == 'train'")
    features = train[
        result_of("rank_cluster_features").query("ranking == 1")["feature"]
    ]
    target = train["logerror"]
    assert len(metrics) == 12
    for model, terms in {
        "linear": features.to_numpy(float),
        "polynomial": brute_force.add_quadratic_terms(features),
    }.items():
        coefficients, intercept = brute_force.least_squares(terms, target)
        expected_rmse = brute_force.rmse(target, intercept + terms @ coefficients)
        expected = [
            len(train),
            expected_rmse,
            1 - expected_rmse**2 / target.var(ddof=0),
        ]
        assert metrics.loc["train", model].tolist() == pytest.approx(expected, rel=1e-9)
    train_rmse = metrics.loc["train", "rmse"]
    assert train_rmse["baseline"] == pytest.approx(target.std(ddof=0))
    for model in ("lasso", "tweedie", "pca"):
        assert (
            train_rmse["polynomial"]
            <= train_rmse["linear"]
            <= train_rmse[model]
            <= train_rmse["baseline"]
        )


def test_saved_study_reproduces_final_metrics(result_of, segments):
    scored = index_by_sale_id(result_of("score_with_saved_study"))
    report = result_of("final_model_readout").set_index("label")
    metrics = (
        result_of("train_and_compare_models")
        .query("model == 'polynomial'")
        .set_index("split_name")
    )
    np.testing.assert_allclose(
        report["rmse"][["Train", "Validate"]], metrics["rmse"][["train", "validate"]]
    )
    assert len(scored) == len(result_of("clean_table")) and scored.notna().all(
        axis=None
    )
    assert scored.index[scored["in_study"]].equals(segments.index)
    assert (scored.groupby(CLUSTERS)["prediction"].nunique() == 1).all()
    for split, label in {"validate": "Validate", "test": "Final (test)"}.items():
        holdout = segments[segments["split_name"] == split].dropna(subset="logerror")
        assert scored.loc[holdout.index, CLUSTERS].equals(holdout[CLUSTERS])
        expected_rmse = brute_force.rmse(
            holdout["logerror"], scored.loc[holdout.index, "prediction"]
        )
        assert report.loc[label, "rmse"] == pytest.approx(expected_rmse)


def test_interrupted_study_resumes_without_sources(
    spark, source_dir, tmp_path, result_of
):
    Study(spark, source_dir, tmp_path).run(until="extract")
    assert [path.name for path in tmp_path.iterdir()] == ["extract"]
    incomplete_dir = tmp_path / "cleaned" / "v000001-0123abcd"
    incomplete_dir.mkdir(parents=True)
    (incomplete_dir / "part-00000.parquet").write_bytes(b"PAR1")

    resumed = Study(spark, tmp_path / "vanished", tmp_path, resume=True).run()
    assert {path.name for path in tmp_path.iterdir()} == set(STAGES)
    pd.testing.assert_frame_equal(
        to_pandas(resumed.final_readout), result_of("final_model_readout")
    )
    pd.testing.assert_frame_equal(
        to_pandas(resumed.overview()), result_of("run_whole_study")
    )


def test_overview_reports_counts_and_rmse_per_stage(result_of):
    overview = result_of("run_whole_study")
    prepared = result_of("prepare_homes")
    split_sizes = prepared["split_name"].value_counts()[["train", "validate", "test"]]
    upstream_counts = [
        len(result_of(name)) for name in ("latest_snapshot", "clean_table")
    ]
    assert overview["row_count"].tolist() == [
        *upstream_counts,
        len(prepared),
        *split_sizes,
    ]
    assert overview["column_count"].tolist() == [37, 14, 15, 15, 15, 15]
    np.testing.assert_allclose(
        overview["rmse"],
        [np.nan] * 3 + result_of("final_model_readout")["rmse"][1:].tolist(),
    )


def test_study_with_missing_source_writes_no_output(spark, tmp_path):
    with pytest.raises(SourceError):
        Study(spark, tmp_path / "vanished", tmp_path).run()
    assert not list(tmp_path.iterdir())


def test_changing_test_split_affects_only_test_metrics(spark, tiny_dir, tmp_path):
    def halve_test_errors(sales: pa.Table) -> pa.Table:
        errors = sales["logerror"]
        is_test = pa.array(
            [
                brute_force.split_of(key) == "test"
                for key in sales["parcelid"].to_pylist()
            ]
        )
        mask = pc.and_(is_test, pc.less(pc.abs(errors), 0.12))
        return sales.set_column(
            2, "logerror", pc.if_else(mask, pc.divide(errors, 2), errors)
        )

    modified_dir = copy_sources(tiny_dir, tmp_path, predictions_2017=halve_test_errors)
    before, after = (
        to_pandas(homes.final_model_readout(spark, input_dir))
        for input_dir in (tiny_dir, modified_dir)
    )
    pd.testing.assert_frame_equal(before[:3], after[:3], rtol=1e-12)
    assert before["rmse"][3] != after["rmse"][3]


def test_cluster_ids_do_not_depend_on_row_order_or_partitioning(
    spark, source_dir, tmp_path, segments
):
    def reverse_rows(table: pa.Table) -> pa.Table:
        return table.take(np.arange(len(table))[::-1])

    reordered_dir = copy_sources(
        source_dir,
        tmp_path,
        properties_2017=reverse_rows,
        predictions_2017=reverse_rows,
    )
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
    }
    rerun_segments = (
        JobResultCache(spark, reordered_dir, conf_overrides)
        .result("cluster_segments")
        .to_pandas()
    )
    assert index_by_sale_id(rerun_segments)[CLUSTERS].equals(segments[CLUSTERS])


def test_high_value_study_uses_only_high_value_homes(
    spark, source_dir, tmp_path, result_of
):
    metrics = to_pandas(
        homes.high_value_homes_study(spark, source_dir, tmp_path)
    ).set_index(["split_name", "model"])
    prepared = to_pandas(Workspace(spark, tmp_path).read("prepared"))
    high_value = result_of("clean_table").query("home_value > 1256382.5")
    assert (
        set(prepared["transactionid"]) <= set(high_value["transactionid"])
        and len(prepared) > len(high_value) / 2
    )
    assert len(metrics) == 12
    assert metrics["rmse"]["train", "linear"] <= metrics["rmse"]["train", "baseline"]


def test_prepared_splits_are_stored_with_their_sizes(spark, tiny_dir, tmp_path):
    split_sizes = (
        to_pandas(homes.prepare_homes(spark, tiny_dir, tmp_path))["split_name"]
        .value_counts()
        .sort_index()
    )
    reported_sizes = rows(Workspace(spark, tmp_path).read("set_sizes"), "split_name")
    assert reported_sizes == [(split, size, 15) for split, size in split_sizes.items()]
    assert len(list(tmp_path.glob("prepared/*/split_name=*"))) == 3
