"""Test the physical plan properties that keep jobs efficient on large data."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.support import force_large_data_plans
from vitalake.analytics import queries as analytics
from vitalake.analytics.periods import period_change
from vitalake.models.queries import forecast_by_series
from vitalake.operators.relational import distinct_grouping_sets
from vitalake.quality.queries import compare_sources
from vitalake.sources.raw import RawTables
from vitalake.staging.estimates import staged_estimates
from vitalake.staging.portal import staged_indicators
from vitalake.staging.queries import band_registry_ages
from vitalake.staging.registry import QUASI_IDENTIFIERS, staged_registry


@pytest.fixture
def plan(capsys):
    """Provide a function that returns the formatted physical plan of a DataFrame."""

    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall("ReadSchema: (.*)", plan))))


def test_decoding_prunes_columns_and_avoids_shuffle(spark, data_dir, plan):
    ages_plan = plan(band_registry_ages(spark, data_dir))
    assert get_scanned_columns(ages_plan) == {
        "edadif",
        "perdif",
    } and "Exchange" not in get_operators(ages_plan)


def test_staging_never_reads_quasi_identifiers(spark, data_dir, plan):
    assert get_scanned_columns(
        plan(staged_registry(RawTables(spark, data_dir)))
    ).isdisjoint(QUASI_IDENTIFIERS)


def test_report_prunes_unused_lookups_and_filters_do_not_repeat_decoding(
    spark, data_dir, plan
):
    monthly_plan = plan(analytics.monthly_series(spark, data_dir))
    assert (
        get_operators(monthly_plan).count("Scan"),
        get_operators(monthly_plan).count("Exchange"),
    ) == (1, 2)
    assert monthly_plan.count("concat_ws(") == 1


def test_report_on_staged_table_pushes_down_year_filter(built_lake, plan):
    change_plan = plan(period_change(built_lake["stage.registry"]))
    assert (
        get_scanned_columns(change_plan) == {"anio_ocurrencia"}
        and "GreaterThanOrEqual(anio_ocurrencia,2015)" in change_plan
    )


def test_distinct_grouping_sets_uses_single_scan(built_lake, plan):
    members_df = distinct_grouping_sets(
        built_lake["stage.registry"],
        {"place": ["dep_ocurrencia"], "time": ["anio_ocurrencia"]},
    )
    assert get_operators(plan(members_df)).count("Scan") == 1
    assert members_df.filter(
        "if(set_name = 'place', anio_ocurrencia IS NOT NULL, dep_ocurrencia IS NOT NULL)"
    ).isEmpty()


def test_cause_department_matrix_partitions_counts_by_cause(spark, data_dir, plan):
    main_plan, _, subquery_plan = plan(
        analytics.cause_department_matrix(spark, data_dir)
    ).partition("Subqueries")
    assert (
        "hashpartitioning(gbd_nombre" in main_plan
        and "SinglePartition" not in main_plan
        and "defunciones" not in subquery_plan
    )


def test_deduplication_applies_window_group_limit_before_shuffle(spark, data_dir, plan):
    operators = get_operators(plan(staged_indicators(RawTables(spark, data_dir))))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_lookups_above_size_threshold_are_not_broadcast(spark, data_dir, plan):
    with force_large_data_plans(spark):
        assert "BroadcastExchange" not in get_operators(
            plan(staged_estimates(RawTables(spark, data_dir)))
        )
        assert (
            get_operators(plan(staged_registry(RawTables(spark, data_dir)))).count(
                "BroadcastExchange"
            )
            == 1
        )


@pytest.mark.parametrize(
    "query",
    [
        analytics.cause_department_matrix,
        analytics.country_burden_change,
        compare_sources,
        forecast_by_series,
    ],
)
def test_reports_avoid_cross_joins_and_python_udfs(spark, data_dir, plan, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow",
        " ".join(get_operators(plan(query(spark, data_dir)))),
    )
