"""Validation of warehouse tables against their declared schemas and keys. Violations are reported, never fixed."""

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vitalake.functions.sql import literal
from vitalake.operators.relational import (
    aggregate,
    union_by_name,
    with_columns,
    project,
    union_sources,
)
from vitalake.operators.schema import Schema, check_schema
from vitalake.sources.lake import Lake
from vitalake.vocabulary import UNKNOWN_ID
from vitalake.warehouse.model import (
    DIMENSION_BY_ID_COLUMN,
    DIMENSIONS,
    FACTS,
    TABLES,
    get_qualified_table_name,
    get_key_columns,
)

log = logging.getLogger(__name__)

_CAUSE_COVERAGE = "cause_coverage"
_KEYS_SCHEMA = Schema(
    table_name="string", **dict.fromkeys(DIMENSION_BY_ID_COLUMN, "int")
)
# A check either references an ID column metric (`figure`) or has a violation count from the schema (`known`).
_CHECKS_SCHEMA = Schema(
    table_name="string",
    check_name="string",
    id_column="string",
    figure="string",
    known="bigint",
)


@dataclass(frozen=True)
class ValidationResult:
    """A validation report with one row per table and check, plus the overall pass/fail status."""

    report: DataFrame
    failed_checks: int

    @property
    def passed(self) -> bool:
        return self.failed_checks == 0


def _plan_checks(table_name: str, df: DataFrame | None) -> Iterator[tuple]:
    first_id_column = get_key_columns(table_name)[0]
    yield table_name, "exists", first_id_column, None, int(df is None)
    if df is None:
        return
    schema_diff = check_schema(df, TABLES[table_name])
    yield table_name, "columns", first_id_column, None, len(schema_diff.missing) + len(
        schema_diff.extra
    )
    yield table_name, "primary_key", first_id_column, "repeats", None
    if table_name in FACTS:
        for id_column in get_key_columns(table_name):
            yield table_name, f"foreign_key:{id_column}", id_column, "orphans", None
        if "id_causa" in get_key_columns(table_name):
            yield table_name, _CAUSE_COVERAGE, "id_causa", "unknown", None


def _union_table_keys(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the tables' key columns into one DataFrame with a column per dimension key."""
    key_dfs = [union_by_name(spark, _KEYS_SCHEMA)]
    for name, df in tables.items():
        existing_key_columns = [
            column for column in get_key_columns(name) if column in df.columns
        ]
        key_exprs = {
            column: f"try_cast({column} AS int)" for column in existing_key_columns
        }
        key_dfs.append(project(df, table_name=literal(name), **key_exprs))
    return union_sources(key_dfs)


def _compute_key_metrics(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rows, duplicate keys, orphaned rows and unknown-member references per table and ID column.

    All tables are processed in one pass. IDs are aggregated before joining to the dimensions, so
    the join runs on distinct values and avoids skew from hot keys.
    """
    id_columns = list(DIMENSION_BY_ID_COLUMN)
    key_counts_df = aggregate(
        _union_table_keys(spark, tables), *_KEYS_SCHEMA.names, copies="count(*)"
    )
    unpivoted_df = key_counts_df.unpivot(
        ["table_name", "copies"], id_columns, "id_column", "id"
    )
    id_counts_df = aggregate(
        unpivoted_df,
        "table_name",
        "id_column",
        "id",
        copies="sum(copies)",
        keys="count(*)",
    )

    dimensions = {name: df for name, df in tables.items() if name in DIMENSIONS}
    dimension_ids_df = _union_table_keys(spark, dimensions).unpivot(
        [], id_columns, "id_column", "id"
    )
    members_df = with_columns(dimension_ids_df.dropna().distinct(), is_member="true")
    return aggregate(
        id_counts_df.join(members_df, ["id_column", "id"], "left"),
        "table_name",
        "id_column",
        row_count="sum(copies)",
        repeats="sum(copies - keys)",
        orphans="sum(copies) FILTER (WHERE is_member IS NULL)",
        unknown=f"sum(copies) FILTER (WHERE id = {UNKNOWN_ID})",
    )


def check_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check existence, columns, primary and foreign keys and cause coverage of all 14 tables.

    A table missing from ``tables`` fails ``exists`` and its other checks are skipped. Cause coverage
    is informational and always passes.
    """
    checks = [
        check for name in TABLES for check in _plan_checks(name, tables.get(name))
    ]
    metric_expr = (
        "map('repeats', repeats, 'orphans', orphans, 'unknown', unknown)[figure]"
    )
    metrics_df = _compute_key_metrics(spark, tables)
    violation_counts_df = project(
        union_by_name(spark, _CHECKS_SCHEMA, checks).join(
            metrics_df, ["table_name", "id_column"], "left"
        ),
        "table_name",
        "check_name",
        row_count="coalesce(row_count, 0)",
        violations=f"coalesce(known, {metric_expr}, 0)",
    )
    results_df = with_columns(
        violation_counts_df,
        passed=f"violations = 0 OR check_name = {literal(_CAUSE_COVERAGE)}",
    )
    return with_columns(results_df, failed_checks="count_if(NOT passed) OVER ()")


def validate_warehouse(lake: Lake) -> ValidationResult:
    """Validate the warehouse tables and write the report to ``audit.warehouse_checks``."""
    existing_tables = {
        name: lake[get_qualified_table_name(name)]
        for name in TABLES
        if get_qualified_table_name(name) in lake
    }
    report_df = lake.replace(
        "audit.warehouse_checks", check_tables(lake.spark, existing_tables)
    )
    result = ValidationResult(report_df, report_df.first().failed_checks)
    if result.passed:
        log.info("The warehouse passed all checks")
    else:
        log.warning("The warehouse failed %d checks", result.failed_checks)
    return result
