"""Tests for queries that depend on a fitted model, checking the invariants that any fit must satisfy."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tests.support import assert_same_rows, rows
from tests.test_models import reference_silhouette, compute_inertia
from vitalake.models import jobs, queries
from vitalake.models.features import CATEGORICAL_FEATURES, FEATURE_KEY, feature_table
from vitalake.operators.sizing import materialize
from vitalake.sources.raw import RawTables
from vitalake.staging.registry import staged_registry


@pytest.fixture(scope="module")
def without_deaths(spark, data_dir, tmp_path_factory):
    """Return a directory of sample tables with an empty registry."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for table in ("dictionary_lines", "cause_groups", "landing_lines"):
        (tables_dir / f"{table}.parquet").symlink_to(Path(data_dir, f"{table}.parquet"))
    RawTables(spark, data_dir)["registry_deaths"].filter("false").write.parquet(
        f"{tables_dir}/registry_deaths.parquet"
    )
    return str(tables_dir)


def best_kmeans_inertia(points, k=4, n_init=500):
    """Return the lowest k-means inertia over ``n_init`` random initializations."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(15):
            labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(1)
            centroids = np.array(
                [points[labels == label].mean(0) for label in set(labels)]
            )
        inertias.append(compute_inertia(points, labels))
    return min(inertias)


def test_forest_predicts_every_feature_row_within_training_range(
    spark, data_dir, expected
):
    result_df = queries.driver_model(spark, data_dir)

    feature_rows = expected.select(
        f"{', '.join(FEATURE_KEY)}, defunciones", "feature_table"
    )
    assert_same_rows(rows(result_df, *FEATURE_KEY, "defunciones"), feature_rows)
    columns = zip(
        *rows(result_df, "defunciones", "es_prueba", "prediccion", "r2_test"),
        strict=True,
    )
    deaths, is_test, predictions, r2 = map(np.array, columns)
    assert 0.15 <= is_test.mean() <= 0.25
    assert (
        deaths[~is_test].min() <= predictions.min()
        and predictions.max() <= deaths[~is_test].max()
    )
    assert r2 == pytest.approx(
        1 - np.mean((deaths - predictions)[is_test] ** 2) / deaths[is_test].var()
    )


def test_forest_explains_half_the_variance_at_about_two_deaths_per_row(
    spark, data_dir, lake
):
    raw_tables = RawTables(spark, str(Path(data_dir).with_name("sf0.1")))
    sampled_df = staged_registry(raw_tables).filter("pmod(xxhash64(*), 100) < 44")

    fit_result = jobs.train_forest(lake, materialize(feature_table(sampled_df)))

    ((deaths_per_row,),) = rows(fit_result.rows, "avg(defunciones)")
    assert 2 <= deaths_per_row < 2.2 and fit_result.score >= 0.5


@pytest.mark.parametrize(
    "query",
    [
        queries.driver_model,
        queries.feature_importance,
        queries.segment_profiles,
        queries.segment_transitions,
    ],
)
def test_empty_registry_returns_empty_results(spark, without_deaths, query):
    assert rows(query(spark, without_deaths)) == []


def test_feature_importance_ranks_known_features_in_descending_order(
    spark, data_dir, expected
):
    ranks, features, importances = zip(
        *sorted(rows(queries.feature_importance(spark, data_dir))), strict=True
    )

    known_features = {"anio", "mes"} | {
        f"{column}_{value}"
        for column in CATEGORICAL_FEATURES
        for (value,) in expected.select(column, "feature_table")
    }
    assert ranks == tuple(range(1, 21)) and len(set(features) & known_features) == 20
    assert (
        list(importances) == sorted(importances, reverse=True)
        and min(importances) >= 0
        and sum(importances) <= 1 + 1e-9
    )


def test_department_segments_have_near_optimal_inertia(spark, data_dir, expected):
    profiles = sorted(rows(queries.segment_profiles(spark, data_dir)))

    share_matrix = sorted(
        expected.select("departamento, periodo, COLUMNS('^pct_')", "share_matrix")
    )
    assert [row[:2] for row in profiles] == [row[:2] for row in share_matrix]
    shares = np.array([row[2:] for row in share_matrix])
    is_pre = np.array([row[1] == "pre" for row in share_matrix])
    common_features = shares[:, shares[is_pre].any(0) & shares[~is_pre].any(0)]
    points = (common_features - common_features.mean(0)) / common_features.std(0)
    labels = np.array([row[2] for row in profiles])
    assert compute_inertia(points, labels) <= 1.15 * best_kmeans_inertia(points)
    assert [row[3] for row in profiles] == pytest.approx(
        [reference_silhouette(points, labels)] * len(profiles)
    )


def test_segment_transitions_are_consistent_and_skip_silhouette(
    spark, data_dir, expected, monkeypatch
):
    monkeypatch.delattr("vitalake.models.segments.silhouette")
    transitions = rows(queries.segment_transitions(spark, data_dir))

    assert_same_rows(
        [row[:1] for row in transitions],
        expected.select("DISTINCT departamento", "share_matrix"),
    )
    pre_sizes, post_sizes = (
        Counter(row[col_idx] for row in transitions if row[col_idx] is not None)
        for col_idx in (1, 2)
    )
    for _, pre_segment, post_segment, *rest in transitions:
        assert rest == [
            None not in (pre_segment, post_segment),
            pre_segment != post_segment,
            pre_sizes.get(pre_segment),
            post_sizes.get(post_segment),
        ]


def test_train_models_reports_exact_metrics_for_linear_models(
    spark, data_dir, expected
):
    metrics = rows(
        queries.train_models(spark, data_dir),
        "metric",
        "exact_value",
        "learned_value IS NOT NULL",
    )

    assert_same_rows(
        metrics,
        [
            *expected.select("DISTINCT 'r2_pre', r2, false", "excess_over_baseline"),
            *expected.select("DISTINCT 'r2_fit', r2, false", "seasonal_forecast"),
            ("r2_test", None, True),
            ("silhouette", None, True),
        ],
    )
