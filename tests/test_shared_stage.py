"""Test that multiple warehouses can share one staging layer. All death records are synthetic."""

import pytest

from tests import samples
from tests.support import assert_same_rows, rows
from vitalake.sources.lake import Lake
from vitalake.staging.jobs import read_staged, stage_all
from vitalake.staging.registry import filter_registry_through_year
from vitalake.warehouse.dimensions import build_dimensions
from vitalake.warehouse.facts import build_facts


def make_staged_lake(spark, *years):
    """Build a staged lake from one source file with two identical death records per file year."""
    lake = Lake.scratch(spark)
    samples.write_lookups(lake)
    records = ({"anio": year, "anoocu": str(year)} for year in years * 2)
    lake.replace("raw.registry_deaths", samples.deaths(spark, *records))
    stage_all(lake, lake.raw)
    return lake


@pytest.fixture(scope="module")
def odd_years(spark):
    return make_staged_lake(spark, None, 1899, 1900, 2019, 2020, 2030, 2031)


@pytest.mark.parametrize(
    ("last_year", "years"),
    [(1800, []), (2019, [None, 1900, 2019]), (2031, [None, 1900, 2019, 2020, 2030])],
)
def test_year_filter_after_staging_matches_filter_before_staging(
    spark, odd_years, last_year, years
):
    expected_df = samples.make_stager(spark).conform(
        odd_years.raw["registry_deaths"].filter(f"anio <= {last_year}")
    )

    filtered_df = filter_registry_through_year(
        odd_years.raw, read_staged(odd_years)["registry"], last_year
    )

    assert_same_rows(rows(filtered_df), rows(expected_df))
    assert_same_rows(rows(filtered_df, "anio"), [(year,) for year in years])
