"""Publish dashboard and data quality report tables from the staging layer."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from vitalake.analytics import periods, rankings, rates, trends
from vitalake.analytics.deaths import preaggregate_deaths
from vitalake.operators.sizing import materialize
from vitalake.quality import completeness, coverage, keys, reconciliation
from vitalake.session import map_concurrently
from vitalake.sources.lake import Lake, MissingTableError, lake_job
from vitalake.sources.raw import RawTables
from vitalake.staging.jobs import read_staged
from vitalake.warehouse.views import national_view, population_view, regional_view

_VIEWS = {
    "national_view": (national_view, "annual"),
    "regional_view": (regional_view, "estimates"),
    "population_view": (population_view, "population"),
}
# Maps each report to its staged sources and views, in argument order. "summary" is the registry
# pre-aggregated into weighted rows, so its reports share a single scan of the death records.
_REPORT_INPUTS: dict[Callable[..., DataFrame], tuple[str, ...]] = {
    periods.period_change: ("summary",),
    periods.period_change_by_department: ("summary",),
    periods.period_change_by_age_and_sex: ("summary",),
    periods.cause_share_shift: ("summary",),
    periods.country_burden_change: ("regional_view",),
    trends.monthly_series: ("summary",),
    trends.annual_series: ("summary",),
    trends.demographic_series: ("summary",),
    trends.cause_series: ("summary",),
    trends.annual_mean_rate: ("national_view",),
    trends.country_trend: ("regional_view",),
    rankings.top_causes: ("summary",),
    rankings.top_departments: ("summary",),
    rankings.top_causes_per_country: ("summary", "crosstab"),
    rankings.leading_cause_per_department: ("summary",),
    rankings.cause_department_matrix: ("summary",),
    rates.rate_per_100k: ("summary", "population_view"),
    rates.age_adjusted_rate: ("summary", "population_view"),
    rates.rate_by_department: ("summary", "areas"),
    periods.care_setting_shift: ("registry",),
    periods.years_of_life_lost: ("registry",),
    rates.suppress_small_cells: ("registry",),
    completeness.registration_delay: ("registry",),
    coverage.unmapped_causes: ("registry",),
    keys.check_foreign_keys: ("registry",),
    reconciliation.check_population_totals: ("population",),
    reconciliation.compare_sources: (
        "registry",
        "annual",
        "regional_view",
        "indicators",
        "crosstab",
    ),
}
REPORTS = {report.__name__: report for report in _REPORT_INPUTS}


@lake_job
def publish_reports(
    lake: Lake, names: Sequence[str] = (), raw: RawTables | None = None
) -> dict[str, DataFrame]:
    """Overwrite ``reports.<name>`` for the given reports, defaulting to all whose sources are staged.

    Census areas are read from ``raw``, which defaults to the lake's raw layer.
    """
    inputs, raw = read_staged(lake), raw or lake.raw
    if "registry" in inputs:
        inputs["summary"] = materialize(preaggregate_deaths(inputs["registry"]))
    if "department_population" in raw:
        inputs["areas"] = raw["department_population"]
    inputs |= {
        name: build_view(inputs[source])
        for name, (build_view, source) in _VIEWS.items()
        if source in inputs
    }
    available_reports = [
        name
        for name, report in REPORTS.items()
        if inputs.keys() >= set(_REPORT_INPUTS[report])
    ]
    if unavailable_reports := [name for name in names if name not in available_reports]:
        raise MissingTableError(
            f"Not all sources of {', '.join(unavailable_reports)} are staged"
        )

    def publish_report(name: str) -> DataFrame:
        report = REPORTS[name]
        return lake.replace(
            f"reports.{name}", report(*map(inputs.get, _REPORT_INPUTS[report]))
        )

    return map_concurrently(lake.spark, publish_report, names or available_reports)
