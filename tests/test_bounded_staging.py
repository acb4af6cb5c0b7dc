"""Tests that deduplication task size stays bounded as the registry grows. All death records are synthetic."""

import pytest

from tests import samples
from tests.support import (
    assert_same_rows,
    force_large_data_plans,
    get_physical_plan,
    rows,
    get_shuffle_partitionings,
)
from vitalake.analytics import queries as analytics
from vitalake.operators.sizing import ROWS_PER_TASK_KEY
from vitalake.session import overridden
from vitalake.staging.registry import deduplicate_deaths


@pytest.mark.parametrize("by_file", [False, True])
def test_deduplication_bounds_rows_per_task(spark, by_file):
    expected_rows = [("large.csv", age) for age in range(120)] + [
        ("small.csv", 1),
        (None, 1),
    ]
    deaths_df = samples.deaths(
        spark,
        *({"source_file": file, "edadif": str(age)} for file, age in expected_rows * 2)
    )
    parsed_df = samples.make_stager(spark).parse(deaths_df)

    with force_large_data_plans(spark), overridden(spark, {ROWS_PER_TASK_KEY: "20"}):
        deduplicated_df = deduplicate_deaths(parsed_df, by_file=by_file)
        actual_rows = rows(
            deduplicated_df, "source_file", "edad", "spark_partition_id()"
        )

    partition_ids = [partition_id for *_, partition_id in actual_rows]
    assert_same_rows([row[:2] for row in actual_rows], expected_rows)
    assert max(map(partition_ids.count, partition_ids)) <= 20
    assert (
        "Aggregate" not in get_physical_plan(deduplicated_df).partition("Exchange")[2]
    )


REPORTS = [
    analytics.period_change,
    analytics.annual_series,
    analytics.care_setting_shift,
    analytics.demographic_series,
    analytics.monthly_series,
    analytics.period_change_by_age_and_sex,
    analytics.period_change_by_department,
    analytics.rate_by_department,
]


@pytest.mark.parametrize("report", REPORTS)
def test_reports_deduplicate_large_registry_with_explicit_partition_count(
    spark, data_dir, monkeypatch, report
):
    monkeypatch.setattr("vitalake.staging.registry.is_small", lambda _: False)
    dedup_shuffles = [
        shuffle
        for shuffle in get_shuffle_partitionings(report(spark, data_dir))
        if "codes#" in shuffle
    ]
    assert len(dedup_shuffles) == 1 and "REPARTITION_BY_NUM" in dedup_shuffles[0]
