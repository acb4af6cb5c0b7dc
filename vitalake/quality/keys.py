"""Checks for duplicate keys in the cross-tabs and orphan foreign keys in newer death records."""

from pyspark.sql import DataFrame

from vitalake.functions.numbers import number, truncate_to_bigint
from vitalake.functions.sql import Sql, null_unless, fill_null
from vitalake.operators.relational import (
    aggregate,
    union_by_name,
    with_columns,
    project,
)
from vitalake.operators.schema import Schema
from vitalake.staging.crosstab import AGE_COLUMNS, ROW_KEY, filter_single_sex_rows
from vitalake.vocabulary import PRE_COVID

# The staged columns that make up each dimension's natural key.
_DIMENSION_KEYS = {
    "cause": ("cie10_code",),
    "geography": ("dep_ocurrencia", "mun_ocurrencia"),
    "time": ("anio_ocurrencia", "mes_ocurrencia_num"),
}


def audit_duplicate_keys(crosstabs: DataFrame) -> DataFrame:
    """Count rows with a duplicate (cause, sex) key, and the deaths they add, per raw cross-tab file.

    Sub-cause rows follow their parent's subtotal and reuse its code, so summing double-counts them.
    """
    row_total = " + ".join(fill_null(number(column), 0) for column in AGE_COLUMNS)
    key_stats = aggregate(
        project(
            filter_single_sex_rows(crosstabs), *ROW_KEY, "line_no", deaths=row_total
        ),
        *ROW_KEY,
        copies="count(*)",
        total="sum(deaths)",
        first_total="min_by(deaths, line_no)",
    )
    file_stats = aggregate(
        key_stats,
        "source_file",
        row_count="sum(copies)",
        distinct_keys="count(*)",
        collisions="sum(copies - 1)",
        deaths_all=truncate_to_bigint("sum(total)"),
        deaths_first=truncate_to_bigint("sum(first_total)"),
    )
    return with_columns(
        file_stats, deaths_repeated="try_subtract(deaths_all, deaths_first)"
    )


def _composite_key(columns: tuple[str, ...]) -> Sql:
    parts = ", ".join(f"string({column})" for column in columns)
    return null_unless(
        f"array({parts})", " AND ".join(f"{column} IS NOT NULL" for column in columns)
    )


def check_foreign_keys(
    deaths: DataFrame, known_until: int = PRE_COVID.last
) -> DataFrame:
    """Count orphan keys in later files against dimensions built from files through year ``known_until``.

    Shows whether facts can be appended without rebuilding dimensions. Reference rows and rows being
    checked are aggregated together to avoid a join. Null keys also count as orphans.
    """
    key_exprs = {
        name: _composite_key(columns) for name, columns in _DIMENSION_KEYS.items()
    }
    keyed_df = project(
        deaths, is_known=fill_null(f"anio <= {known_until}", False), **key_exprs
    )
    key_stats = aggregate(
        keyed_df.unpivot("is_known", list(key_exprs), "key_name", "value"),
        "key_name",
        "value",
        is_orphan="value IS NULL OR NOT bool_or(is_known)",
        checked="count_if(NOT is_known)",
    )
    key_names_df = union_by_name(
        deaths.sparkSession, Schema(key_name="string"), zip(key_exprs)
    )
    counts = aggregate(
        key_stats.unionByName(key_names_df, allowMissingColumns=True),
        "key_name",
        checked_rows="sum(coalesce(checked, 0))",
        null_rows="sum(if(value IS NULL, coalesce(checked, 0), 0))",
        orphan_rows="sum(if(is_orphan, checked, 0))",
        orphan_values="count_if(is_orphan AND value IS NOT NULL)",
    )
    return with_columns(counts, passed="orphan_rows = 0")
