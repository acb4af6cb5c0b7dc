"""Time series of deaths and rates. Years and months with no deaths are omitted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.analytics.deaths import WEIGHT_COLUMN, count_deaths, get_row_weight
from vitalake.functions.dates import is_pre_covid, month_start, period_label, year_start
from vitalake.functions.demography import REGISTRY_SEXES, sex_name
from vitalake.functions.numbers import between, percent
from vitalake.functions.sql import fill_null
from vitalake.operators.relational import aggregate, project
from vitalake.vocabulary import NOT_APPLICABLE, STUDY_WINDOW

_YEAR = "anio_ocurrencia"
_MONTH = "mes_ocurrencia_num"
_PERIOD = period_label(is_pre_covid(_YEAR))


def monthly_series(deaths: DataFrame) -> DataFrame:
    """Count registered deaths per month within the study window."""
    in_window_df = deaths.filter(
        f"{between(_YEAR, *STUDY_WINDOW)} AND {_MONTH} IS NOT NULL"
    )
    return project(
        count_deaths(in_window_df, _YEAR, _MONTH),
        fecha_mes=month_start(_YEAR, _MONTH),
        pre_post_covid=_PERIOD,
        defunciones="defunciones",
    )


def annual_series(deaths: DataFrame) -> DataFrame:
    """Count registered deaths per year, flagging the years within the study window."""
    return project(
        count_deaths(deaths.filter(f"{_YEAR} IS NOT NULL"), _YEAR),
        fecha_anio=year_start(_YEAR),
        pre_post_covid=_PERIOD,
        defunciones="defunciones",
        in_window=between(_YEAR, *STUDY_WINDOW),
    )


def demographic_series(deaths: DataFrame) -> DataFrame:
    """Count registered deaths per year by life stage and separately by sex, in a single pass."""
    demographics_df = project(
        deaths.filter(f"{_YEAR} IS NOT NULL"),
        fecha_anio=year_start(_YEAR),
        edad="categoria_etaria",
        sexo=sex_name("sexo", REGISTRY_SEXES),
        **{WEIGHT_COLUMN: get_row_weight(deaths)},
    )
    unpivoted_df = demographics_df.unpivot(
        ["fecha_anio", WEIGHT_COLUMN], ["edad", "sexo"], "breakdown", "grupo"
    )
    return count_deaths(unpivoted_df, "fecha_anio", "breakdown", "grupo")


def cause_series(deaths: DataFrame) -> DataFrame:
    """Compute each cause group's deaths, share and rank for every study year with deaths.

    Missing years are zero-filled for each group, and unmapped deaths are ranked as their own group.
    Each window partition has one row per cause group, which the crosswalk limits to 2,600.
    """
    in_window_df = deaths.filter(between(_YEAR, *STUDY_WINDOW))
    counts_df = count_deaths(
        in_window_df, _YEAR, gbd_nombre=fill_null("gbd_nombre", NOT_APPLICABLE)
    )
    causes_df = aggregate(
        counts_df,
        "gbd_nombre",
        by_year=f"map_from_entries(collect_list(({_YEAR}, defunciones)))",
    )
    cause_years_df = project(
        causes_df,
        "*",
        year=f"explode(sequence({STUDY_WINDOW.first}, {STUDY_WINDOW.last}))",
    )
    zero_filled_df = project(
        cause_years_df,
        fecha_anio=year_start("year"),
        gbd_nombre="gbd_nombre",
        defunciones=fill_null("by_year[year]", 0),
    )
    ranked_df = project(
        zero_filled_df,
        "*",
        share_pct=percent(
            "defunciones", "sum(defunciones) OVER (PARTITION BY fecha_anio)"
        ),
        posicion="row_number() OVER (PARTITION BY fecha_anio ORDER BY defunciones DESC, gbd_nombre)",
    )
    return ranked_df.filter("share_pct IS NOT NULL")


def annual_mean_rate(national: DataFrame) -> DataFrame:
    """Return the ministry's official rate per year; multiple rates for a year are averaged, not summed."""
    known_year_df = national.filter("fecha_anio IS NOT NULL")
    return aggregate(known_year_df, "fecha_anio", tasa_por_100k="avg(tasa_por_100k)")


def country_trend(regional: DataFrame) -> DataFrame:
    """Sum estimated deaths by year, country and cause group; a null group marks the country's annual total."""
    total_keys = ["fecha_anio", "pais_iso3", "pais_nombre"]
    cause_keys = ["fecha_anio", "pais_iso3", "gbd_nombre", "pais_nombre"]
    return regional.groupingSets([cause_keys, total_keys], *cause_keys).agg(
        F.expr("sum(valor) AS muertes")
    )
