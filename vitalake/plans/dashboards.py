"""Build one table of data points for all 14 dashboard charts, reading only from the warehouse."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from vitalake.analytics import periods, rankings, trends
from vitalake.analytics.deaths import deaths_from_registry_view, preaggregate_deaths
from vitalake.functions.sql import Sql, literal
from vitalake.operators.relational import project, union_sources
from vitalake.operators.sizing import materialize
from vitalake.sources.lake import Lake, MissingTableError, lake_job
from vitalake.warehouse.runs import require_consistent
from vitalake.warehouse.views import create_catalog_views

DASHBOARDS_TABLE = "reports.dashboards"


class Chart(NamedTuple):
    """A chart definition: its report function, column expressions, row filter and source view."""

    report: Callable[[DataFrame], DataFrame]
    figure: Sql = "defunciones"
    date: Sql = "NULL"
    series: Sql = "NULL"
    department: Sql = "NULL"
    rows: Sql = "true"
    view: str = "view_registry"


# Keyed by "<dashboard>.<position>". Dashboards: 1 = overview, 2 = causes, 3 = geography and demographics.
CHARTS = {
    "1.1": Chart(periods.period_change, "defunciones_pre"),
    "1.2": Chart(periods.period_change, "defunciones_post"),
    "1.3": Chart(periods.period_change, "variacion_pct"),
    "1.4": Chart(trends.monthly_series, date="fecha_mes", series="pre_post_covid"),
    "1.5": Chart(
        trends.annual_series,
        date="fecha_anio",
        series="pre_post_covid",
        rows="in_window",
    ),
    "1.6": Chart(
        trends.annual_mean_rate, "tasa_por_100k", "fecha_anio", view="view_national"
    ),
    "2.1": Chart(rankings.top_causes, series="gbd_nombre"),
    "2.2": Chart(rankings.top_causes, series="gbd_nombre", rows="top_10"),
    "2.3": Chart(trends.annual_series, date="fecha_anio", series="pre_post_covid"),
    "2.4": Chart(
        trends.country_trend,
        "muertes",
        "fecha_anio",
        "pais_nombre",
        rows="gbd_nombre IS NULL",
        view="view_regional",
    ),
    "3.1": Chart(rankings.top_departments, department="dep_ocurrencia"),
    "3.2": Chart(
        trends.demographic_series,
        date="fecha_anio",
        series="grupo",
        rows="breakdown = 'edad'",
    ),
    "3.3": Chart(
        trends.demographic_series,
        date="fecha_anio",
        series="grupo",
        rows="breakdown = 'sexo'",
    ),
    "3.4": Chart(
        rankings.cause_department_cells,
        series="gbd_nombre",
        department="dep_ocurrencia",
    ),
}


@lake_job
def refresh_dashboards(lake: Lake) -> DataFrame:
    """Overwrite ``reports.dashboards`` with one row per chart and data point, updating all charts at once.

    The registry fact table is scanned once to build an aggregate shared by its twelve charts.
    Charts whose source was never delivered are skipped.
    """
    require_consistent(lake)
    views = create_catalog_views(lake)
    if "view_registry" not in views:
        raise MissingTableError(f"The warehouse in {lake.root} has no registry")
    views["view_registry"] = materialize(
        preaggregate_deaths(deaths_from_registry_view(views["view_registry"]))
    )
    chart_dfs = (
        project(
            chart.report(views[chart.view]).filter(chart.rows),
            chart=literal(chart_id),
            fecha=f"date({chart.date})",
            serie=f"string({chart.series})",
            dep_ocurrencia=f"string({chart.department})",
            valor=f"double({chart.figure})",
        )
        for chart_id, chart in CHARTS.items()
        if chart.view in views
    )
    return lake.replace(DASHBOARDS_TABLE, union_sources(chart_dfs))
