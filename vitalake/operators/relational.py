"""Projection, aggregation and union helpers that take SQL expressions keyed by column name."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.sql import Constant, Sql, identifier, literal, map_lookup
from vitalake.operators.schema import Schema


def _alias_expressions(expressions: dict[str, Sql]) -> list[Sql]:
    return [
        f"{expression} AS {identifier(name)}"
        for name, expression in expressions.items()
    ]


def project(df: DataFrame, /, *kept: str, **computed: Sql) -> DataFrame:
    """Select the ``kept`` columns, followed by the ``computed`` columns."""
    return df.selectExpr(*kept, *_alias_expressions(computed))


def with_columns(df: DataFrame, /, **computed: Sql) -> DataFrame:
    """Add or replace columns. References to existing column names always resolve to the input."""
    if computed.keys().isdisjoint(df.columns):
        return project(df, "*", **computed)
    return project(df, **{name: identifier(name) for name in df.columns} | computed)


def aggregate(df: DataFrame, /, *keys: str, **measures: Sql) -> DataFrame:
    """Group by ``keys`` and compute ``measures``. Without keys, return a single global row."""
    if not keys:
        return project(df, **measures)
    return df.groupBy(*keys).agg(*map(F.expr, _alias_expressions(measures)))


def distinct_grouping_sets(
    df: DataFrame, grouping_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the distinct values of several grouping sets in a single pass.

    ``set_name`` identifies each row's grouping set. Columns outside that set are null.
    """
    columns = list(
        dict.fromkeys(
            column for set_columns in grouping_sets.values() for column in set_columns
        )
    )
    names_by_grouping_id = {
        sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in set_columns
        ): name
        for name, set_columns in grouping_sets.items()
    }
    grouped = df.groupingSets(list(grouping_sets.values()), *columns)
    return grouped.agg(
        F.expr(f"{map_lookup('grouping_id()', names_by_grouping_id)} AS set_name")
    )


def union_sources(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, skipping ``None`` and filling missing columns with null."""
    available_dfs = [df for df in dfs if df is not None]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        available_dfs,
    )


def union_by_name(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence[Constant]] = ()
) -> DataFrame:
    """Create a small, possibly empty DataFrame from literal rows using an inline ``VALUES`` table."""

    def row_to_sql(row: Sequence[Constant]) -> Sql:
        typed_values = zip(row, schema.types.values(), strict=True)
        return (
            "("
            + ", ".join(
                f"CAST({literal(value)} AS {dtype})" for value, dtype in typed_values
            )
            + ")"
        )

    values_sql = ", ".join(map(row_to_sql, rows))
    columns_sql = ", ".join(map(identifier, schema.names))
    if not values_sql:
        null_row_sql = row_to_sql([None] * len(schema.names))
        return spark.sql(
            f"SELECT * FROM VALUES {null_row_sql} AS constants({columns_sql}) WHERE false"
        )
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS constants({columns_sql})")
