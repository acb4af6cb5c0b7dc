"""Staging of modelled burden estimates and their uncertainty bounds."""

from pyspark.sql import DataFrame

from vitalake.functions.demography import ESTIMATE_SEXES, life_stage, sex_flags
from vitalake.functions.numbers import parse_bounded_int, number
from vitalake.functions.sql import null_unless, literal
from vitalake.functions.text import null_unless_allowed, recode, regex_replace
from vitalake.operators.relational import aggregate, with_columns, project
from vitalake.operators.schema import Schema
from vitalake.operators.sizing import broadcast_if_small
from vitalake.sources.raw import RawTables
from vitalake.vocabulary import ALL_AGES, BOTH_SEXES, FEMALE, MALE, YearRange

STAGED_ESTIMATES_SCHEMA = Schema(
    id="bigint",
    grupo_poblacion="string",
    medida="string",
    metrica="string",
    pais="string",
    pais_iso3="string",
    sexo="string",
    es_masculino="boolean",
    es_femenino="boolean",
    es_total="boolean",
    es_desconocido="boolean",
    grupo_edad="string",
    causa="string",
    id_etario="int",
    categoria_etaria="string",
    gbd_code="string",
    gbd_nombre="string",
    gbd_cause_id="bigint",
    anio="int",
    valor="double",
    limite_inferior="double",
    limite_superior="double",
    source_file="string",
    ingestion_ts="timestamp_ntz",
)

# Year range, measures and labels used by the publisher.
ESTIMATE_YEARS = YearRange(1990, 2023)
DEATHS_MEASURE, COUNT_METRIC = "Deaths", "Número"
_MEASURES = (DEATHS_MEASURE, "DALYs", "YLDs", "YLLs", "Prevalence", "Incidence")
_METRICS = {"Number": COUNT_METRIC, "Rate": "Tasa", "Percent": "Porcentaje"}
_SEXES = {"Both": BOTH_SEXES, "Male": MALE, "Female": FEMALE}
_ALL_AGES = "All ages"
_TRAILING_PARENS_PATTERN = r"(?s)\(.*\) *\z"


def conform_estimates(
    estimates: DataFrame,
    country_codes: DataFrame,
    cause_groups: DataFrame,
    *,
    deduplicate: bool = True,
) -> DataFrame:
    """Conform raw estimates to the staged schema, excluding ``id``.

    Rows lacking a known country, valid year or valid value are unusable and dropped. A bound on the
    wrong side of its estimate is set to null. Duplicates are removed unless ``deduplicate=False``.
    """
    parsed = project(
        estimates,
        "source_file",
        "ingestion_ts",
        grupo_poblacion="population_group",
        pais="location_name",
        grupo_edad="age",
        causa="cause",
        sexo=recode("sex", _SEXES),
        metrica=f"trim({recode('metric', _METRICS)})",
        medida=f"trim({regex_replace('measure_name', _TRAILING_PARENS_PATTERN)})",
        anio=parse_bounded_int("data_year", *ESTIMATE_YEARS),
        valor=number("val"),
        limite_inferior=number("lower_bound"),
        limite_superior=number("upper_bound"),
    )
    validated = with_columns(
        parsed.filter("anio IS NOT NULL AND valor >= 0"),
        metrica=null_unless_allowed("metrica", _METRICS.values()),
        medida=null_unless_allowed("medida", _MEASURES),
        limite_inferior=null_unless(
            "limite_inferior", "limite_inferior BETWEEN 0 AND valor"
        ),
        limite_superior=null_unless("limite_superior", "limite_superior >= valor"),
    )
    countries = project(
        country_codes.dropna(), pais="country_name", pais_iso3="country_code"
    )
    groups = project(
        cause_groups.filter("gbd_code IS NOT NULL"),
        "gbd_code",
        "gbd_nombre",
        "gbd_cause_id",
        causa="gbd_nombre",
    )
    with_country = validated.join(broadcast_if_small(countries), "pais")
    deduplicated = with_country.distinct() if deduplicate else with_country
    band_id = null_unless(literal(ALL_AGES.id), f"grupo_edad = {literal(_ALL_AGES)}")
    enriched = with_columns(
        deduplicated.join(broadcast_if_small(groups), "causa", "left"),
        id_etario=band_id,
        categoria_etaria=life_stage(band_id),
        **sex_flags("sexo", ESTIMATE_SEXES),
    )
    return STAGED_ESTIMATES_SCHEMA.without("id").select(enriched)


def find_unmapped_locations(
    estimates: DataFrame, country_codes: DataFrame
) -> DataFrame:
    """Return location names with no country code and the number of rows staging drops for each."""
    location_counts = aggregate(estimates, "location_name", row_count="count(*)")
    return location_counts.join(
        project(country_codes.dropna(), location_name="country_name"),
        "location_name",
        "anti",
    )


def staged_estimates(raw: RawTables, *, deduplicate: bool = True) -> DataFrame:
    """Build the staged estimates from the raw tables."""
    lookups = raw["country_codes"], raw["cause_groups"]
    return conform_estimates(raw["burden_estimates"], *lookups, deduplicate=deduplicate)
