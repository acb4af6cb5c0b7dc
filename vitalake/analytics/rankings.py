"""Rankings of causes and locations by death count. Deaths are aggregated before ranking."""

from pyspark.sql import DataFrame

from vitalake.analytics.deaths import count_deaths, get_row_weight
from vitalake.functions.numbers import percent
from vitalake.functions.sql import fill_null
from vitalake.functions.text import fold_accents
from vitalake.operators.ranking import top_k, top_k_per_group
from vitalake.operators.relational import (
    aggregate,
    with_columns,
    project,
    union_sources,
)
from vitalake.operators.sizing import materialize
from vitalake.vocabulary import NOT_APPLICABLE


def _count_deaths_by(deaths: DataFrame, *columns: str) -> DataFrame:
    """Count deaths by the given columns, grouping nulls under ``NOT_APPLICABLE``."""
    return count_deaths(
        deaths, **{column: fill_null(column, NOT_APPLICABLE) for column in columns}
    )


def top_causes(deaths: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` cause groups by registered deaths, flagging the top ten."""
    top_causes_df = top_k(
        _count_deaths_by(deaths, "gbd_nombre"), "gbd_nombre", "defunciones", k
    )
    return with_columns(top_causes_df, top_10="posicion <= 10")


def top_departments(deaths: DataFrame, k: int = 22) -> DataFrame:
    """Return the top ``k`` departments by deaths, keeping the registry's spelling."""
    return top_k(
        _count_deaths_by(deaths, "dep_ocurrencia"), "dep_ocurrencia", "defunciones", k
    )


def top_causes_per_country(
    deaths: DataFrame, crosstab: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` cause groups per country across the registry and cross-tab sources."""
    group_keys = ("pais_iso3", "gbd_nombre")
    combined_df = union_sources(
        [
            project(deaths, *group_keys, defunciones=get_row_weight(deaths)),
            project(crosstab, *group_keys, "defunciones"),
        ]
    )
    totals_df = aggregate(
        combined_df, *group_keys, defunciones="try_sum(defunciones)"
    ).dropna()
    return top_k_per_group(totals_df, "pais_iso3", "gbd_nombre", "defunciones", k)


def leading_cause_per_department(deaths: DataFrame) -> DataFrame:
    """Return each department's most frequent cause group and its share of the department's total deaths."""
    known_department_df = deaths.filter("dep_ocurrencia IS NOT NULL")
    cause_counts_df = count_deaths(
        known_department_df, "gbd_nombre", departamento=fold_accents("dep_ocurrencia")
    )
    departments_df = aggregate(
        cause_counts_df.withColumnRenamed("defunciones", "deaths"),
        "departamento",
        gbd_nombre="min_by(gbd_nombre, (-deaths, gbd_nombre)) FILTER (WHERE gbd_nombre IS NOT NULL)",
        defunciones="max(deaths) FILTER (WHERE gbd_nombre IS NOT NULL)",
        department_deaths="sum(deaths)",
    )
    leading_causes_df = departments_df.filter("gbd_nombre IS NOT NULL")
    return with_columns(
        leading_causes_df, share_pct=percent("defunciones", "department_deaths")
    )


def cause_department_cells(deaths: DataFrame) -> DataFrame:
    """Count deaths by cause group and department, omitting combinations with no deaths."""
    return _count_deaths_by(deaths, "gbd_nombre", "dep_ocurrencia")


def cause_department_matrix(deaths: DataFrame) -> DataFrame:
    """Return one row per cause group, with department names and death counts as parallel arrays.

    Departments are data-dependent, so they are stored as array values instead of pivoted columns.
    Counts are collected per cause group; only the list of department names is shared across rows.
    """
    counts_df = materialize(cause_department_cells(deaths))
    department_names = aggregate(
        counts_df, names="sort_array(collect_set(dep_ocurrencia))"
    ).scalar()
    collect_counts_expr = "collect_list((dep_ocurrencia AS name, defunciones))"
    causes_df = aggregate(
        counts_df, "gbd_nombre", cells=collect_counts_expr, total="sum(defunciones)"
    )
    # Sort to align the counts with the department names; a lookup per name would take quadratic time.
    zero_fill_expr = "transform(array_except(departamentos, cells.name), absent -> (absent AS name, 0L AS defunciones))"
    return project(
        causes_df.withColumn("departamentos", department_names),
        "gbd_nombre",
        "departamentos",
        defunciones=f"sort_array(concat(cells, {zero_fill_expr})).defunciones",
        total="total",
    )
