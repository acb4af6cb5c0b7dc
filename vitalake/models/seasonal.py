"""A trend and seasonality model of monthly deaths, for excess mortality and forecasts.

Deaths are modelled as a linear yearly trend plus one intercept per calendar month. The least-squares
solution is closed-form, so a single aggregation fits any number of series, and the fitted model is
itself a table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitalake.functions.dates import is_pre_covid
from vitalake.functions.numbers import between, round_half_even, percent
from vitalake.functions.sql import Sql, null_unless, literal, is_in
from vitalake.operators.relational import aggregate, with_columns, project
from vitalake.vocabulary import FEMALE, MALE, POST_COVID, PRE_COVID, YearRange

SERIES_KEY = ("departamento", "causa_capitulo")
MODELLED_YEARS = YearRange(PRE_COVID.first)
NEW_NORMAL_YEARS = YearRange(2022)
FORECAST_YEARS = YearRange(2025, 2027)
FORECAST_SCENARIO = "nueva_normalidad_2022_2024"
SCENARIO_WINDOWS = {
    "pred_pre": PRE_COVID,
    "pred_all": MODELLED_YEARS,
    "pred_recent": NEW_NORMAL_YEARS,
}

# Predicates for the demographic groups used to report excess deaths. The groups overlap.
DEMOGRAPHIC_GROUPS = {
    "Total": "true",
    "<65 años": is_in("grupo_edad", ["Niñez", "Juventud", "Adultez"]),
    ">65 años": is_in("grupo_edad", ["Vejez"]),
    "Hombres": is_in("sexo", [MALE]),
    "Mujeres": is_in("sexo", [FEMALE]),
}

_YEARLY_AGGREGATES = {
    "observado": "sum(observado)",
    "esperado": "round(sum(esperado), 1)",
    "exceso": "round(sum(exceso), 1)",
}
_FITTED_VALUE_SQL = "mean_deaths + slope * (anio - mean_year)"


def _explode_years(years: YearRange) -> Sql:
    return f"explode(sequence({years.first}, {years.last}))"


def compute_monthly_totals(
    features: DataFrame, series: Sequence[str] = ()
) -> DataFrame:
    """Sum deaths into ``observado`` per series and valid month. Months without deaths have no row."""
    valid_df = features.filter(
        f"{between('anio', *MODELLED_YEARS)} AND {between('mes', 1, 12)}"
    )
    return aggregate(valid_df, *series, "anio", "mes", observado="sum(defunciones)")


def fit_seasonal(
    totals: DataFrame, years: YearRange, series: Sequence[str] = ()
) -> DataFrame:
    """Fit each series on its totals within ``years``; return one row per series and calendar month.

    ``mean_year`` and ``mean_deaths`` are null for a month without training rows. ``slope``,
    ``r2``, ``sigma`` (the residuals' sample standard deviation) and ``training_months`` describe the
    whole series. A series has at most twelve rows a year, so ``collect_list`` is safe at any scale.
    """
    month_window = f"OVER (PARTITION BY {', '.join([*series, 'mes'])})"
    train_df = with_columns(
        totals.filter(between("anio", *years)),
        mean_year=f"avg(anio) {month_window}",
        mean_deaths=f"avg(observado) {month_window}",
    )
    fits = aggregate(
        with_columns(train_df, x="anio - mean_year", y="observado - mean_deaths"),
        *series,
        slope="coalesce(try_divide(sum(x * y), sum(x * x)), 0)",
        months="map_from_entries(collect_set((mes, (mean_year, mean_deaths))))",
        points="collect_list((x, y))",
        variation=null_unless(
            "var_pop(observado) * count(*)", "min(observado) < max(observado)"
        ),
        training_months="count(*)",
    )
    residual_sum_squares = "aggregate(points, 0D, (total, point) -> total + pow(point.y - slope * point.x, 2))"
    return project(
        project(
            with_columns(fits, residual=residual_sum_squares),
            "*",
            mes="explode(sequence(1, 12))",
        ),
        *series,
        "mes",
        "slope",
        "training_months",
        mean_year="months[mes].mean_year",
        mean_deaths="months[mes].mean_deaths",
        r2="1 - residual / variation",
        sigma=null_unless(
            "sqrt(residual / (training_months - 1))", "training_months > 1"
        ),
    )


def with_expected_deaths(
    df: DataFrame, model: DataFrame, series: Sequence[str] = ()
) -> DataFrame:
    """Join the model on series and month to add expected deaths (``esperado``, to one decimal) and ``r2``."""
    joined_df = df.join(model, [*series, "mes"], "left")
    return project(
        joined_df, *df.columns, esperado=round_half_even(_FITTED_VALUE_SQL, 1), r2="r2"
    )


def excess_over_baseline(
    totals: DataFrame, baseline: DataFrame, series: Sequence[str] = ()
) -> DataFrame:
    """Compute observed minus expected deaths for each month."""
    return project(
        with_expected_deaths(totals, baseline, series),
        *series,
        "anio",
        "mes",
        es_pre_covid=is_pre_covid("anio"),
        observado="observado",
        esperado="esperado",
        exceso="round(observado - esperado, 1)",
        r2="r2",
    )


def summarize_excess(excess: DataFrame) -> DataFrame:
    """Pivot national excess into a year-by-month matrix, with the peak year and the total since 2020.

    The unpartitioned windows process only one row per year.
    """
    month_columns = {
        f"exceso_{month:02}": f"max(exceso) FILTER (WHERE mes = {month})"
        for month in range(1, 13)
    }
    yearly_df = aggregate(excess, "anio", **_YEARLY_AGGREGATES, **month_columns)
    return with_columns(
        yearly_df,
        exceso_post=f"round(sum({null_unless('exceso', f'anio >= {POST_COVID.first}')}) OVER (), 1)",
        es_pico="exceso IS NOT NULL AND row_number() OVER (ORDER BY exceso DESC, anio) = 1",
    )


def explode_demographic_groups(features: DataFrame) -> DataFrame:
    """Explode each feature row into one row per matching ``grupo`` in :data:`DEMOGRAPHIC_GROUPS`."""
    groups = ", ".join(
        null_unless(literal(name), predicate)
        for name, predicate in DEMOGRAPHIC_GROUPS.items()
    )
    return with_columns(features, grupo=f"explode(array_compact(array({groups})))")


def aggregate_yearly_excess(excess: DataFrame, series: Sequence[str] = ()) -> DataFrame:
    """Sum monthly excess by year, and add it as a percentage of expected deaths where those are positive."""
    yearly_df = aggregate(excess, *series, "anio", **_YEARLY_AGGREGATES)
    return with_columns(
        yearly_df, exceso_pct=null_unless(percent("exceso", "esperado"), "esperado > 0")
    )


def forecast(
    model: DataFrame,
    series: Sequence[str] = (),
    years: YearRange = FORECAST_YEARS,
    band_decimals: int = 0,
) -> DataFrame:
    """Forecast each month of ``years`` with a band of one residual standard deviation, rounded to ``band_decimals``."""
    prediction = f"bigint({round_half_even(_FITTED_VALUE_SQL)})"
    band = f"bigint({round_half_even('sigma', band_decimals)})"
    return project(
        project(model, "*", anio=_explode_years(years)),
        *series,
        "anio",
        "mes",
        defunciones_pred=prediction,
        lim_inf=f"{prediction} - {band}",
        lim_sup=f"{prediction} + {band}",
        sigma="round(sigma, 6)",
        r2="r2",
    )


def build_national_forecast(model: DataFrame) -> DataFrame:
    """Build the national forecast, with yearly totals and the band rounded to the nearest hundred."""
    return project(
        forecast(model, band_decimals=-2),
        "anio",
        "mes",
        "defunciones_pred",
        "lim_inf",
        "lim_sup",
        pred_anual="sum(defunciones_pred) OVER (PARTITION BY anio)",
        sigma="sigma",
        r2="r2",
        escenario=literal(FORECAST_SCENARIO),
    )


def aggregate_yearly_forecast(monthly_forecast: DataFrame) -> DataFrame:
    """Sum a monthly forecast and its lower and upper bounds by year."""
    sums = {
        column: f"sum({column})"
        for column in ("defunciones_pred", "lim_inf", "lim_sup")
    }
    return aggregate(monthly_forecast, "anio", **sums)


def pivot_forecast(monthly_forecast: DataFrame) -> DataFrame:
    """Pivot a forecast to one row per year and one column per month to show seasonality."""
    month_columns = {
        f"pred_{month:02}": f"max(defunciones_pred) FILTER (WHERE mes = {month})"
        for month in range(1, 13)
    }
    return aggregate(
        monthly_forecast, "anio", **month_columns, pred_anual="sum(defunciones_pred)"
    )


def project_scenario_trends(
    features: DataFrame, years: YearRange = FORECAST_YEARS
) -> DataFrame:
    """Project yearly deaths by fitting a linear trend to each of three training windows.

    ``gap`` measures how much including the pandemic years raises the projection.
    """
    regressions, projections = {}, {}
    for name, window in SCENARIO_WINDOWS.items():
        regr_args = f"(deaths, anio) FILTER (WHERE {between('anio', *window)})"
        regressions[name] = (
            f"(regr_slope{regr_args} AS slope, regr_avgx{regr_args} AS x, regr_avgy{regr_args} AS y)"
        )
        projections[name] = (
            f"bigint({round_half_even(f'{name}.y + {name}.slope * (anio - {name}.x)')})"
        )
    fitted_df = aggregate(
        aggregate(features, "anio", deaths="sum(defunciones)"), **regressions
    )
    projected_df = project(
        project(fitted_df, "*", anio=_explode_years(years)), "anio", **projections
    )
    return with_columns(projected_df, gap="pred_all - pred_pre")
