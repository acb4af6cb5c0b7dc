"""Tests that compare each query with its independent reference SQL on the sample tables."""

import pytest

from vitalake.analytics import queries as analytics
from vitalake.expected_sql import ExpectedSql
from vitalake.ingest import queries as ingest
from vitalake.models import queries as models
from vitalake.plans import queries as plans
from vitalake.quality import queries as quality
from vitalake.staging import queries as staging
from vitalake.warehouse import queries as warehouse

EXPECTED_SQL = ExpectedSql()
EXACT_QUERIES = {
    name: query
    for module in (ingest, staging, warehouse, quality, analytics, models, plans)
    for name, query in vars(module).items()
    if name in EXPECTED_SQL and query.__module__ == module.__name__
}
STAGE_QUERIES = {
    "staged_registry": staging.stage_registry,
    "staged_crosstab": staging.stage_crosstab,
    "staged_estimates": staging.stage_estimates,
    "staged_indicators": staging.stage_indicators,
    "staged_population": staging.stage_population,
    "staged_annual": staging.stage_annual,
}


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_returns_expected_rows(spark, data_dir, expected, name):
    expected.check(EXACT_QUERIES[name](spark, data_dir), name)


@pytest.mark.parametrize("name", STAGE_QUERIES)
def test_staged_table_has_expected_rows_and_unique_ids(spark, data_dir, expected, name):
    staged_df = STAGE_QUERIES[name](spark, data_dir)

    expected.check(staged_df.drop("id"), name)
    key_columns = [
        column for column in ("source_table", "id") if column in staged_df.columns
    ]
    assert (
        staged_df.select(key_columns).dropna().distinct().count() == staged_df.count()
    )
