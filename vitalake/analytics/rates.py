"""Mortality rates and small-cell suppression for published counts."""

from pyspark.sql import DataFrame

from vitalake.analytics.deaths import count_deaths
from vitalake.functions.demography import REGISTRY_SEXES, band_label, sex_name
from vitalake.functions.numbers import between
from vitalake.functions.sql import null_unless, literal, fill_null
from vitalake.functions.text import normalize_whitespace, fold_accents
from vitalake.operators.privacy import SMALL_CELL_THRESHOLD, flag_small_cells
from vitalake.operators.records import deduplicate_by_key
from vitalake.operators.relational import aggregate, with_columns, union_sources
from vitalake.vocabulary import PRE_COVID, STUDY_WINDOW, UNKNOWN_AGE, YearRange

_SEX = sex_name("sexo", REGISTRY_SEXES)
_BAND_JOIN_KEYS = ["anio_ocurrencia", "sexo_nombre", "grupo_edad"]
_MAX_POPULATION = 1_000_000_000


def _count_deaths_by_band(deaths: DataFrame) -> DataFrame:
    known_year_df = deaths.filter("anio_ocurrencia IS NOT NULL")
    return count_deaths(
        known_year_df,
        "anio_ocurrencia",
        sexo_nombre=_SEX,
        grupo_edad=band_label("id_etario"),
    )


def rate_per_100k(deaths: DataFrame, population: DataFrame) -> DataFrame:
    """Compute deaths per 100,000 by year, sex and age band; the rate is null where the population is unknown.

    Both sides are aggregated before the join, so duplicate population keys cannot cause fan-out.
    """
    band_population_df = aggregate(
        population, *_BAND_JOIN_KEYS, population="sum(population)"
    )
    rate_expr = "try_divide(100000D * defunciones, population)"
    return with_columns(
        _count_deaths_by_band(deaths).join(band_population_df, _BAND_JOIN_KEYS, "left"),
        tasa_por_100k=rate_expr,
    )


def age_adjusted_rate(
    deaths: DataFrame, population: DataFrame, covered: YearRange = STUDY_WINDOW
) -> DataFrame:
    """Compute crude and age-adjusted deaths per 100,000 by year and sex.

    Population ageing alone raises the crude rate; the adjusted rate isolates the change in risk.
    The standard population is both sexes combined over 2015-2019. The adjusted rate is null if
    any age band in the standard lacks population data for that year and sex. The crude rate uses
    only the age bands with population data, counted in ``bands``. Deaths and rates are null for
    years outside ``covered`` or with no deaths. The windows cover one row per year, sex and band.
    """
    valid_population_df = population.filter(
        f"anio_ocurrencia > 0 AND grupo_edad <> {literal(UNKNOWN_AGE.label)}"
    )
    band_population_df = aggregate(
        valid_population_df, *_BAND_JOIN_KEYS, population="sum(population)"
    ).filter("population > 0")
    standard_population_expr = null_unless(
        "population", between("anio_ocurrencia", *PRE_COVID)
    )
    strata_df = with_columns(
        band_population_df.join(
            _count_deaths_by_band(deaths.filter(between("anio_ocurrencia", *covered))),
            _BAND_JOIN_KEYS,
            "full",
        ),
        weight=f"sum({standard_population_expr}) OVER (PARTITION BY grupo_edad)",
        standard_bands=f"size(collect_set({null_unless('grupo_edad', f'{standard_population_expr} > 0')}) OVER ())",
        deaths=null_unless(
            fill_null("defunciones", 0),
            "sum(defunciones) OVER (PARTITION BY anio_ocurrencia) > 0",
        ),
    )
    adjusted_rate_expr = "100000 * sum(weight * deaths / population) / sum(weight)"
    return aggregate(
        strata_df.filter("population IS NOT NULL"),
        "anio_ocurrencia",
        "sexo_nombre",
        bands="count(*)",
        defunciones="sum(deaths)",
        tasa_por_100k="100000 * sum(deaths) / sum(population)",
        tasa_ajustada_por_100k=null_unless(
            adjusted_rate_expr, "count(weight) = max(standard_bands)"
        ),
    )


def deduplicate_census_areas(areas: DataFrame) -> DataFrame:
    """Keep the latest valid row per census area and year, breaking ties by largest population, then department name."""
    normalized_df = with_columns(
        areas,
        anio="data_year",
        departamento=fold_accents(normalize_whitespace("department")),
    )
    valid_df = normalized_df.filter(
        f"departamento IS NOT NULL AND {between('population', 0, _MAX_POPULATION)}"
    )
    latest_first_expr = "TIMESTAMP_NTZ '1970-01-01' - ingestion_ts"
    return deduplicate_by_key(
        valid_df,
        ["area_id", "anio"],
        [latest_first_expr, "-population", "departamento"],
    )


def rate_by_department(deaths: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute and rank annual deaths per 100,000 inhabitants by department, for study years with deaths.

    Accents are stripped on both sides because spellings differ between the sources. Missing
    population is never imputed: the rate and rank are null instead. Each window partition has one
    row per department.
    """
    group_keys = ("anio", "departamento")
    in_window = between("anio", *STUDY_WINDOW)
    known_department_df = deaths.filter("dep_ocurrencia IS NOT NULL")
    death_counts_df = count_deaths(
        known_department_df,
        anio="anio_ocurrencia",
        departamento=fold_accents("dep_ocurrencia"),
    )
    combined_df = union_sources(
        [
            death_counts_df,
            deduplicate_census_areas(areas).select(*group_keys, "population"),
        ]
    ).filter(in_window)
    totals_df = aggregate(
        combined_df,
        *group_keys,
        defunciones=fill_null("sum(defunciones)", 0),
        population="sum(population)",
    )
    rank_expr = "row_number() OVER (PARTITION BY anio ORDER BY tasa_por_100k DESC, departamento)"
    ranked_df = with_columns(
        with_columns(
            totals_df, tasa_por_100k="try_divide(100000D * defunciones, population)"
        ),
        posicion=null_unless(rank_expr, "tasa_por_100k IS NOT NULL"),
        year_deaths="sum(defunciones) OVER (PARTITION BY anio)",
    )
    return ranked_df.filter("year_deaths > 0").drop("year_deaths")


def suppress_small_cells(
    deaths: DataFrame, threshold: int = SMALL_CELL_THRESHOLD
) -> DataFrame:
    """Count deaths by municipality, cause, age band and sex, suppressing counts below ``threshold``."""
    group_keys = ("dep_ocurrencia", "mun_ocurrencia", "cie10_code", "id_etario")
    counts_df = count_deaths(deaths, *group_keys, sexo_nombre=_SEX)
    return flag_small_cells(counts_df, "defunciones", blank=True, threshold=threshold)
