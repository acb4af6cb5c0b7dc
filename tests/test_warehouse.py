"""Tests for building, validating and rebuilding the warehouse."""

import shutil

import pytest

from tests.support import assert_same_rows, make_raw_df, rows
from vitalake.analytics import periods, rankings, trends
from vitalake.analytics.deaths import deaths_from_registry_view
from vitalake.plans.dashboards import refresh_dashboards
from vitalake.plans.rebuild import rebuild, reconcile_layers
from vitalake.plans.reporting import REPORTS, publish_reports
from vitalake.sources.lake import Lake
from vitalake.sources.raw import RawTables
from vitalake.staging.jobs import stage_all
from vitalake.warehouse.dimensions import build_dimensions
from vitalake.warehouse.facts import build_facts
from vitalake.warehouse.model import FACTS
from vitalake.warehouse.views import VIEWS, read_registry_view


@pytest.fixture
def ministry_lake(spark, lake):
    """Return a lake whose only staged record is one annual count."""
    annual_count = {
        "source_table": "annual_counts",
        "data_year": "2020",
        "total_deaths": "9",
    }
    lake.replace(
        "raw.annual_counts", make_raw_df(spark, "ministry_series", annual_count)
    )
    stage_all(lake, lake.raw)
    return lake


@pytest.mark.parametrize("name", [*FACTS, *VIEWS])
def test_catalog_facts_and_views_match_expected(spark, built_lake, expected, name):
    expected.check(spark.sql(f"SELECT * FROM {built_lake.name}_warehouse.{name}"), name)


def test_reports_from_stored_tables_match_expected(
    spark, built_lake, data_dir, expected
):
    reports = publish_reports(built_lake, raw=RawTables(spark, data_dir))

    assert reports.keys() == REPORTS.keys()
    for name, report_df in reports.items():
        expected.check(report_df, name)


@pytest.mark.parametrize(
    "report",
    [
        periods.period_change_by_age_and_sex,
        trends.monthly_series,
        trends.annual_series,
        rankings.top_departments,
    ],
)
def test_reports_from_registry_view_match_reports_from_staging(
    built_lake, expected, report
):
    expected.check(
        report(deaths_from_registry_view(read_registry_view(built_lake))),
        report.__name__,
    )


def test_dashboards_depend_only_on_warehouse_layer(built_lake, lake, expected):
    shutil.copytree(
        *(
            f"{data_lake.root.removeprefix('file:')}/warehouse"
            for data_lake in (built_lake, lake)
        )
    )
    expected.check(refresh_dashboards(lake), "refresh_dashboards")


def test_rebuild_resumes_from_stored_layers_without_raw_tables(spark, built_lake):
    rows_before = rows(reconcile_layers(built_lake))
    reopened_lake = Lake(spark, built_lake.root, built_lake.name)

    validation = rebuild(reopened_lake, start_at="facts")

    assert_same_rows(rows(reconcile_layers(reopened_lake)), rows_before)
    assert validation.failed_checks == validation.report.filter("NOT passed").count()
