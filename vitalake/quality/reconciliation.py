"""Reconciliation of totals within and across sources."""

from pyspark.sql import DataFrame

from vitalake.functions.causes import broad_cause_code
from vitalake.functions.numbers import percent
from vitalake.functions.sql import literal
from vitalake.operators.relational import (
    aggregate,
    with_columns,
    project,
    union_sources,
)
from vitalake.staging.annual import IS_COUNT
from vitalake.vocabulary import ALL_AGES, HOME_COUNTRY


def check_population_totals(population: DataFrame) -> DataFrame:
    """Compare summed age bands with the published all-ages total to detect gaps and double counting."""
    is_age_band = f"id_etario <> {ALL_AGES.id}"
    totals = aggregate(
        population.filter("data_year IS NOT NULL"),
        "country_code",
        "data_year",
        "sex",
        bands=f"count(DISTINCT if({is_age_band} AND population IS NOT NULL, id_etario, NULL))",
        band_total=f"sum(population) FILTER (WHERE {is_age_band})",
        published_total=f"max(population) FILTER (WHERE id_etario = {ALL_AGES.id})",
    )
    diff_expr = "band_total - published_total"
    return with_columns(
        totals,
        difference=diff_expr,
        difference_pct=percent(diff_expr, "published_total"),
    )


def compare_sources(
    deaths: DataFrame,
    annual: DataFrame,
    regional: DataFrame,
    indicators: DataFrame,
    crosstab: DataFrame,
) -> DataFrame:
    """Return yearly death totals per source and the difference between registry and ministry totals.

    The sources are unioned and aggregated once to avoid joins. Ministry totals are averaged
    because a year may be reported twice. The cross-tabs cover a different country.
    """
    home_code = literal(HOME_COUNTRY.code)
    broad_cause_totals = indicators.filter(
        f"country_code = {home_code} AND sex = 'all' AND id_etario = {ALL_AGES.id} "
        f"AND {broad_cause_code('icd10_group')} IS NOT NULL"
    )
    union_df = union_sources(
        [
            project(deaths, anio="anio_ocurrencia", registry="1L"),
            project(annual.filter(IS_COUNT), "anio", ministry="defunciones"),
            project(
                regional.filter(f"pais_iso3 = {home_code}"),
                anio="anio_ocurrencia",
                estimates="valor",
            ),
            project(broad_cause_totals, anio="data_year", portal="deaths"),
            project(crosstab, "anio", crosstab="defunciones"),
        ]
    )
    yearly_totals = aggregate(
        union_df.filter("anio IS NOT NULL"),
        "anio",
        registry="sum(registry)",
        ministry="avg(ministry)",
        estimates="sum(estimates)",
        portal="sum(portal)",
        crosstab="try_sum(crosstab)",
    )
    diff_expr = "registry - ministry"
    return with_columns(
        yearly_totals,
        registry_gap=diff_expr,
        registry_gap_pct=percent(diff_expr, "ministry"),
    )
