"""Test the models against brute-force references and on synthetic data with a known signal."""

import itertools
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel

from tests.support import assert_same_rows, make_df, rows
from vitalake.models import breaks, forest, jobs, seasonal, segments, trees
from vitalake.models.features import FEATURE_KEY, FEATURE_TABLE, SHARE_COLUMNS
from vitalake.models.forest import ForestSettings
from vitalake.models.segments import SegmentSettings
from vitalake.sources.lake import Lake
from vitalake.vocabulary import PRE_COVID

SMALL_FOREST = ForestSettings(trees=10, groves=3)
FAST_SEGMENT_SETTINGS = SegmentSettings(starts=2)


def make_monthly_totals_df(spark, points):
    series, years, months, deaths = zip(*points, strict=True)
    return make_df(spark, series=series, anio=years, mes=months, observado=deaths)


def test_seasonal_fit_matches_least_squares_on_series_with_gaps(spark):
    rng = np.random.default_rng(3)
    grid = itertools.product("ab", range(2015, 2020), range(1, 13))
    points = [(*cell, int(rng.integers(1, 900))) for cell in grid if rng.random() < 0.7]
    observed_df = make_monthly_totals_df(spark, points)

    model = seasonal.fit_seasonal(observed_df, PRE_COVID, ["series"])

    for name in "ab":
        years, months, deaths = np.array(
            [point[1:] for point in points if point[0] == name]
        ).T
        design = np.column_stack([years - 2015, np.eye(12)[months - 1]])
        fitted = design @ np.linalg.lstsq(design, deaths)[0]
        series_df = observed_df.filter(f"series = '{name}'")
        result = sorted(
            rows(
                seasonal.with_expected_deaths(series_df, model, ["series"]),
                "anio",
                "mes",
                "esperado",
            )
        )
        assert [row[2] for row in result] == pytest.approx(fitted, abs=0.05001)
        (metrics,) = set(rows(model.filter(f"series = '{name}'"), "r2", "sigma"))
        assert metrics == pytest.approx(
            (
                1 - np.var(deaths - fitted) / np.var(deaths),
                np.std(deaths - fitted, ddof=1),
            )
        )


def test_sparse_series_get_constant_or_null_baseline(spark):
    observed_df = make_monthly_totals_df(
        spark,
        [
            ("flat", 2019, 1, 5),
            ("flat", 2021, 1, 8),
            ("flat", 2021, 2, 8),
            ("new", 2020, 1, 3),
        ],
    )

    model = seasonal.fit_seasonal(observed_df, PRE_COVID, ["series"])

    excess = rows(
        seasonal.excess_over_baseline(observed_df, model, ["series"]),
        "series",
        "mes",
        "exceso",
        "r2",
    )
    expected = [
        ("flat", 1, 0.0, None),
        ("flat", 1, 3.0, None),
        ("flat", 2, None, None),
        ("new", 1, None, None),
    ]
    assert_same_rows(excess, expected)


def test_forecast_without_training_rows_includes_all_months(spark):
    model = seasonal.fit_seasonal(
        make_monthly_totals_df(spark, [("a", 2019, 1, 5)]), seasonal.NEW_NORMAL_YEARS
    )
    assert rows(
        seasonal.build_national_forecast(model), "count(*)", "count(defunciones_pred)"
    ) == [(36, 0)]


def test_pivot_forecast_leaves_untrained_months_null(spark):
    model = seasonal.fit_seasonal(
        make_monthly_totals_df(spark, [("a", 2022, 2, 9), ("a", 2023, 2, 5)]),
        seasonal.NEW_NORMAL_YEARS,
    )
    pivoted_df = seasonal.pivot_forecast(seasonal.build_national_forecast(model))
    expected = [(2025, None, -3, -3), (2026, None, -7, -7), (2027, None, -11, -11)]
    assert (
        sorted(rows(pivoted_df, "anio", "pred_01", "pred_02", "pred_anual")) == expected
    )


def test_unknown_age_or_sex_counts_only_in_total(spark):
    features_df = make_df(
        spark,
        anio=[2019, 2020, 2020],
        mes=[1, 1, 1],
        sexo=["Mujer", "Mujer", "Desconocido"],
        grupo_edad=["Vejez", "Adultez", "No especificado"],
        defunciones=[10, 12, 3],
    )
    observed_df = seasonal.compute_monthly_totals(
        seasonal.explode_demographic_groups(features_df), ["grupo"]
    )

    excess_df = seasonal.excess_over_baseline(
        observed_df, seasonal.fit_seasonal(observed_df, PRE_COVID, ["grupo"]), ["grupo"]
    )

    expected = [
        ("Total", 15, 10.0, 5.0, 50.0),
        ("Mujeres", 12, 10.0, 2.0, 20.0),
        ("<65 años", 12, None, None, None),
    ]
    assert_same_rows(
        rows(
            seasonal.aggregate_yearly_excess(excess_df, ["grupo"])
            .filter("anio = 2020")
            .drop("anio")
        ),
        expected,
    )


def test_structural_break_is_earliest_best_split_and_null_for_constant_series(spark):
    months = list(itertools.product(range(2015, 2025), range(1, 13)))
    months_by_series = {"flat": months, "step": months[30:], "bump": months[40:80]}
    observed_df = make_monthly_totals_df(
        spark,
        [
            (name, *month, 4)
            for name, series_months in months_by_series.items()
            for month in series_months
        ],
    )

    actual = rows(breaks.detect_structural_breaks(observed_df, ["series"]))

    expected = [
        ("step", 360, date(2017, 7, 1), 0.0, 4.0, 1.0),
        ("bump", 160, date(2018, 5, 1), 0.0, 2.0, 0.25),
    ]
    assert_same_rows(actual, [*expected, ("flat", 480, None, None, None, None)])


def test_fully_grown_tree_fits_its_bootstrap_sample_exactly():
    rng = np.random.default_rng(5)
    features = pa.table(
        {
            "number": np.arange(6000) % 20,
            "category": [f"c{i // 20}" for i in range(6000)],
        }
    )
    deaths = rng.permutation(6000)

    tree = trees.grow_trees(
        features.append_column("deaths", [deaths]), 1, [0], min_leaf_rows=1, seed=0
    )

    assert np.mean(
        trees.sum_tree_predictions(tree, features) == deaths
    ) == pytest.approx(1 - 1 / np.e, abs=0.02)


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic feature rows whose deaths depend only on old age (strongly) and sex (weakly)."""
    demographics = (["Hombre", "Mujer"], ["Vejez", "Niñez"])
    feature_keys = list(
        itertools.product(
            range(2015, 2021), range(1, 13), "NSEW", ["Otras"], *demographics
        )
    )
    deaths = [
        1 + 20 * (age_group == "Vejez") + 4 * (sex == "Hombre")
        for *_, sex, age_group in feature_keys
    ]
    return make_df(
        spark,
        **dict(zip(FEATURE_KEY, zip(*feature_keys, strict=True), strict=True)),
        defunciones=deaths,
    )


@pytest.fixture(scope="module")
def trained(spark, planted):
    lake = Lake.scratch(spark)
    jobs.train_excess(lake, planted)
    return lake, jobs.train_forest(lake, planted, SMALL_FOREST)


def test_forest_recovers_known_signal(trained):
    _, fit = trained
    holdout = np.array(rows(fit.rows.filter("es_prueba"), "defunciones", "prediccion"))
    importances = dict(
        rows(
            forest.compute_feature_importance(fit.model, fit.rows),
            "factor",
            "importancia",
        )
    )

    assert 0.15 < len(holdout) / fit.rows.count() < 0.25
    assert (
        fit.score
        == pytest.approx(1 - np.mean(np.diff(holdout) ** 2) / np.var(holdout[:, 0]))
        and fit.score > 0.99
    )
    assert importances["grupo_edad_Vejez"] + importances["grupo_edad_Niñez"] > 0.9
    assert sum(importances.values()) == pytest.approx(1)


def test_forest_is_independent_of_row_order_and_holdout_targets(trained):
    _, fit = trained
    perturbed_df = fit.rows.selectExpr(
        *FEATURE_KEY, "if(es_prueba, 999, defunciones) AS defunciones"
    ).repartition(3)

    split_df = forest.split_train_test(perturbed_df, SMALL_FOREST)
    predictions_df = forest.predict(forest.fit_forest(split_df, SMALL_FOREST), split_df)

    columns = (*FEATURE_KEY, "es_prueba", "prediccion")
    assert_same_rows(rows(predictions_df, *columns), rows(fit.rows, *columns))


def test_saved_models_score_unseen_categories_and_months(spark, planted, trained):
    lake, fit = trained
    unseen_df = (
        planted.filter("anio = 2020 AND mes < 3")
        .replace("N", "Unseen", "departamento")
        .replace(2, 0, "mes")
    )

    scored_df = jobs.score(Lake(spark, lake.root), unseen_df)

    columns = (*FEATURE_KEY, "prediccion")
    assert_same_rows(
        rows(scored_df, *columns), rows(forest.predict(fit.model, unseen_df), *columns)
    )
    assert set(rows(scored_df, "mes", "esperado_nacional")) == {(1, 208.0), (0, None)}


def make_shares_df(spark, shares):
    """Build rows of nine shares each, alternating "post" and "pre" periods for departments d0, d1, ..."""
    return make_df(
        spark,
        departamento=[f"d{i // 2}" for i in range(len(shares))],
        periodo=[("post", "pre")[i % 2] for i in range(len(shares))],
        **dict(zip(SHARE_COLUMNS, np.array(shares, dtype=float).T, strict=True)),
    )


def compute_inertia(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def reference_silhouette(points, labels):
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    scores = np.zeros(len(points))
    for i, label in enumerate(labels):
        if (cluster_size := (labels == label).sum()) > 1:
            intra_distance = distances[i, labels == label].sum() / (cluster_size - 1)
            nearest_distance = min(
                distances[i, labels == other].mean() for other in set(labels) - {label}
            )
            scores[i] = (nearest_distance - intra_distance) / max(
                nearest_distance, intra_distance
            )
    return scores.mean()


def test_segments_are_close_to_optimal_clustering(spark, lake):
    shares = np.random.default_rng(4).dirichlet(np.ones(9), 8)
    shares[1::2, 0], shares[:, 1] = 0, 0.1
    shares_df = make_shares_df(spark, shares)

    fit = jobs.train_segments(lake, shares_df)

    labels = np.array(
        [cluster for *_, cluster in sorted(rows(fit.rows.drop("silhouette")))]
    )
    points = (shares[:, 2:] - shares[:, 2:].mean(0)) / shares[:, 2:].std(0)
    min_inertia = min(
        compute_inertia(points, np.array([0, *rest]))
        for rest in itertools.product(range(4), repeat=7)
    )
    centroids = np.array([points[labels == label].mean(0) for label in range(4)])
    assert compute_inertia(points, labels) <= 1.15 * min_inertia
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(1) == labels
    ).all()
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    assert fit.score == pytest.approx(reference_silhouette(points, labels))

    clustered_df = PipelineModel.load(jobs.segments_model_path(lake)).transform(
        shares_df
    )
    job_counts = []
    for points_per_block in (3, 1):
        spark.sparkContext.setJobGroup(
            job_group := f"silhouette-{points_per_block}", ""
        )
        assert segments.silhouette(clustered_df, points_per_block) == pytest.approx(
            fit.score
        )
        job_counts.append(
            len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))
        )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert job_counts[1] <= job_counts[0] + 1


@pytest.mark.parametrize(
    ("mixes", "clusters", "score"),
    [([1, 1, 1, 1], [0, 0, 0, 0], None), ([1, 2, 2, 1], [0, 1, 1, 0], 1)],
)
def test_fewer_distinct_points_than_k_get_one_cluster_each(
    spark, mixes, clusters, score
):
    shares_df = make_shares_df(spark, [[mix / 10] * 9 for mix in mixes])

    clustered_df = segments.fit_segments(shares_df, FAST_SEGMENT_SETTINGS).transform(
        shares_df
    )

    assert [
        row[2]
        for row in sorted(rows(clustered_df, "departamento", "periodo", "cluster"))
    ] == clusters
    assert segments.silhouette(clustered_df) == score


def test_department_with_single_period_counts_as_changed(spark):
    clustered_df = make_df(
        spark,
        departamento="aabbc",
        periodo=["pre", "post", "pre", "post", "post"],
        cluster=[0, 0, 0, 1, 1],
    )
    expected = [
        ("a", 0, 0, True, False, 2, 1),
        ("b", 0, 1, True, True, 2, 2),
        ("c", None, 1, False, True, None, 2),
    ]
    assert_same_rows(rows(segments.compute_segment_transitions(clustered_df)), expected)


def test_training_publishes_and_logs_all_four_models(built_lake, expected):
    jobs.train_models(built_lake, SMALL_FOREST, FAST_SEGMENT_SETTINGS)

    log_rows = rows(
        built_lake[jobs.TRAINING_LOG_TABLE], "model_name", "input_rows", "written_rows"
    )
    counts_by_model = {name: row_counts for name, *row_counts in log_rows}
    assert counts_by_model.keys() == {"excess", "forecast", "drivers", "segments"}
    assert counts_by_model["drivers"] == [built_lake[FEATURE_TABLE].count(), 20]
    assert (counts_by_model["excess"], counts_by_model["forecast"]) == (
        [60, 120],
        [36, 36],
    )
    expected.check(built_lake["predictions.forecast"], "seasonal_forecast")
    export_dir = Path(built_lake.root.removeprefix("file:"), "exports", "predictions")
    assert len(list(export_dir.glob("*/_SUCCESS"))) == 8
