"""Comparisons between the pre-COVID (2015-2019) and post-COVID (2020-2024) periods."""

from pyspark.sql import DataFrame

from vitalake.analytics.deaths import get_row_weight
from vitalake.functions.demography import REGISTRY_SEXES, band_label, sex_name
from vitalake.functions.numbers import between, percent
from vitalake.functions.sql import Sql, fill_null
from vitalake.functions.text import fold_accents
from vitalake.operators.relational import aggregate, with_columns, project
from vitalake.vocabulary import (
    NOT_APPLICABLE,
    POST_COVID,
    PRE_COVID,
    STUDY_WINDOW,
    UNKNOWN,
)

PREMATURE_AGE_LIMIT = 70
_PERIODS = {"pre": PRE_COVID, "post": POST_COVID}


def _sum_per_period(metric: str, value_expr: Sql) -> dict[str, Sql]:
    return {
        f"{metric}_{period}": fill_null(
            f"sum({value_expr}) FILTER (WHERE {between('anio_ocurrencia', *year_range)})",
            0,
        )
        for period, year_range in _PERIODS.items()
    }


def _with_change(totals_df: DataFrame, metric: str) -> DataFrame:
    difference = f"{metric}_post - {metric}_pre"
    return with_columns(
        totals_df,
        diferencia=difference,
        variacion_pct=percent(difference, f"{metric}_pre"),
    )


def _with_share_shift(totals_df: DataFrame, window_spec: Sql = "") -> DataFrame:
    share_exprs = {
        f"share_{period}_pct": percent(
            f"defunciones_{period}", f"sum(defunciones_{period}) OVER ({window_spec})"
        )
        for period in _PERIODS
    }
    return with_columns(
        with_columns(totals_df, **share_exprs),
        shift_points="share_post_pct - share_pre_pct",
    )


def period_totals(deaths: DataFrame, /, **groups: Sql) -> DataFrame:
    """Count registered deaths per period, optionally grouped by the given named expressions."""
    in_window_df = deaths.filter(between("anio_ocurrencia", *STUDY_WINDOW))
    weighted_df = project(
        in_window_df, "anio_ocurrencia", **groups, deaths=get_row_weight(deaths)
    )
    return aggregate(weighted_df, *groups, **_sum_per_period("defunciones", "deaths"))


def period_change(deaths: DataFrame, /, **groups: Sql) -> DataFrame:
    """Return :func:`period_totals` with the absolute and percentage change between periods."""
    return _with_change(period_totals(deaths, **groups), "defunciones")


def period_change_by_department(deaths: DataFrame) -> DataFrame:
    """Compute the period change by department. Accents are stripped because spellings vary across years."""
    return period_change(
        deaths, departamento=fill_null(fold_accents("dep_ocurrencia"), NOT_APPLICABLE)
    )


def period_change_by_age_and_sex(deaths: DataFrame) -> DataFrame:
    """Compute the period change by age band and sex, to show which groups the pandemic affected most."""
    groups = {
        "sexo_nombre": sex_name("sexo", REGISTRY_SEXES),
        "grupo_edad": band_label("id_etario"),
    }
    return period_change(deaths, **groups)


def cause_share_shift(deaths: DataFrame) -> DataFrame:
    """Compute each cause group's share of deaths per period and the shift in percentage points.

    The unpartitioned window covers one row per cause group, which the crosswalk limits to 2,600.
    """
    return _with_share_shift(
        period_totals(deaths, gbd_nombre=fill_null("gbd_nombre", NOT_APPLICABLE))
    )


def care_setting_shift(deaths: DataFrame) -> DataFrame:
    """Compute the share of deaths per period by place of death and by medical care received.

    A shift from hospitals to homes indicates reduced access to care. ``aspecto`` is ``sitio`` or
    ``asistencia``; within each, unknown values are included and the shares sum to 100.
    """
    care_settings_df = project(
        deaths,
        "anio_ocurrencia",
        sitio=fill_null("tipo_ocurrencia", UNKNOWN),
        asistencia=fill_null("asistencia_medica", UNKNOWN),
    )
    unpivoted_df = care_settings_df.unpivot(
        "anio_ocurrencia", ["sitio", "asistencia"], "aspecto", "valor"
    )
    return _with_share_shift(
        period_totals(unpivoted_df, aspecto="aspecto", valor="valor"),
        "PARTITION BY aspecto",
    )


def years_of_life_lost(
    deaths: DataFrame, before_age: int = PREMATURE_AGE_LIMIT
) -> DataFrame:
    """Compute years of potential life lost before ``before_age`` by cause group and period, with the change.

    Unlike a death count, this gives more weight to deaths at younger ages. Deaths of unknown age
    contribute no years and are counted in ``sin_edad``.
    """
    in_window_df = project(
        deaths.filter(between("anio_ocurrencia", *STUDY_WINDOW)),
        "anio_ocurrencia",
        "edad",
        gbd_nombre=fill_null("gbd_nombre", NOT_APPLICABLE),
    )
    years_lost_exprs = _sum_per_period(
        "anios_perdidos", f"greatest({before_age} - edad, 0)"
    )
    return _with_change(
        aggregate(
            in_window_df,
            "gbd_nombre",
            sin_edad="count_if(edad IS NULL)",
            **years_lost_exprs,
        ),
        "anios_perdidos",
    )


def country_burden_change(regional: DataFrame) -> DataFrame:
    """Compute each country's estimated deaths, share of the regional total and change between periods.

    The unpartitioned window covers only one row per country in the region.
    """
    country_keys = ("pais_iso3", "pais_nombre")
    totals_df = aggregate(
        regional,
        *country_keys,
        muertes="sum(valor)",
        **_sum_per_period("muertes", "valor"),
    )
    shares_df = project(
        totals_df,
        *country_keys,
        "muertes",
        share_pct=percent("muertes", "sum(muertes) OVER ()"),
        muertes_pre="muertes_pre",
        muertes_post="muertes_post",
    )
    return _with_change(shares_df, "muertes")
