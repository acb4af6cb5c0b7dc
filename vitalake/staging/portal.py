"""Staging of the statistics portal's two exports: deaths by broad cause, and population."""

from pyspark.sql import DataFrame

from vitalake.functions.dates import parse_export_timestamp
from vitalake.functions.demography import PORTAL_SEXES, life_stage, sex_flags
from vitalake.functions.numbers import null_if_out_of_range
from vitalake.functions.sql import Sql, literal, map_lookup, is_in, fill_null
from vitalake.functions.text import normalize_whitespace, recode, record_hash, slug
from vitalake.operators.privacy import flag_small_cells
from vitalake.operators.records import deduplicate_by_key
from vitalake.operators.relational import (
    aggregate,
    with_columns,
    project,
    union_sources,
)
from vitalake.operators.schema import Schema
from vitalake.session import utc_now
from vitalake.sources.raw import PREAMBLE_COLUMNS, RawTables
from vitalake.vocabulary import (
    ALL_AGES,
    FIVE_YEAR_BANDS,
    HOME_COUNTRY,
    INFANTS,
    OLDEST_AGE_BAND,
    ONE_TO_FOUR,
    PLAUSIBLE_YEARS,
    UNKNOWN_AGE,
)

_CODE_FIELDS = Schema(sex="string", age_group_code="string", age_group="string")
_DEMOGRAPHIC_FIELDS = Schema(
    es_masculino="boolean",
    es_femenino="boolean",
    es_total="boolean",
    es_desconocido="boolean",
    id_etario="int",
    categoria_etaria="string",
)
_SOURCE_LINEAGE_FIELDS = Schema(
    country_name="string",
    region_code="string",
    region_name="string",
    source_location="string",
    source_export_date_raw="string",
)
_COMMON_TRAILING_FIELDS = Schema(
    **_DEMOGRAPHIC_FIELDS.types,
    sensitive_cell_flag="boolean",
    **_SOURCE_LINEAGE_FIELDS.types,
    source_export_ts="timestamp_ntz",
    privacy_class="string",
    record_hash="string",
    ingestion_ts="timestamp_ntz",
)
STAGED_INDICATORS_SCHEMA = Schema(
    id="bigint",
    country_code="string",
    indicator_code="string",
    data_year="int",
    **_CODE_FIELDS.types,
    deaths="double",
    pct_of_deaths="double",
    std_rate="double",
    crude_rate="double",
    source_file="string",
    indicator_name="string",
    icd10_group="string",
    **_COMMON_TRAILING_FIELDS.types,
)
STAGED_POPULATION_SCHEMA = Schema(
    id="bigint",
    country_code="string",
    data_year="int",
    **_CODE_FIELDS.types,
    population="double",
    source_file="string",
    **_COMMON_TRAILING_FIELDS.types,
)

_INDICATOR_KEY = ("country_code", "indicator_code", "data_year", *_CODE_FIELDS.names)
_POPULATION_KEY = ("country_code", "data_year", *_CODE_FIELDS.names)
_MAX_VALID_COUNT = 1e9

# Mappings from lowercased portal values to standard codes.
_UNKNOWN = "unknown"
_SEX_CODES = {"both": "all", "bothsexes": "all", "males": "male", "females": "female"}
_RANGED_BANDS = {
    f"{band.lowest}-{band.highest}": band for band in (ONE_TO_FOUR, *FIVE_YEAR_BANDS)
}
_AGE_CODES = {
    "age_all": "all",
    "age00": "0",
    **{
        f"age{band.lowest:02}_{band.highest:02}": code
        for code, band in _RANGED_BANDS.items()
    },
    "age85_over": "85+",
    "age55_74": "55-74",
    "age75_over": "75+",
}
_AGE_LABELS = {f"[{code}]": code for code in _AGE_CODES.values()}
_BANDS_BY_CODE = {
    "0": INFANTS,
    **_RANGED_BANDS,
    "85+": OLDEST_AGE_BAND,
    _UNKNOWN: UNKNOWN_AGE,
    "age_unknown": UNKNOWN_AGE,
    "all": ALL_AGES,
}
_OVERLAPPING_BANDS = (
    "55-74",
    "75+",
    "age00_04",
    "age05_14",
    "age15_24",
    "age25_34",
    "age35_54",
)

# Defaults for values missing from an export's preamble.
_LINEAGE_DEFAULTS = {
    "country_code": HOME_COUNTRY.code,
    "country_name": HOME_COUNTRY.name,
    "region_code": "CSA",
    "region_name": "Central and South America",
}
_PRIVACY_CLASS = "aggregated_public"


def harmonize_codes(exports: DataFrame) -> DataFrame:
    """Map ``sex``, ``age_group_code`` and ``age_group`` to their standard codes."""
    normalized = with_columns(
        exports,
        **{
            column: f"lower({normalize_whitespace(column)})"
            for column in _CODE_FIELDS.names
        },
    )
    age_code = fill_null(recode("age_group_code", _AGE_CODES), _UNKNOWN)
    return with_columns(
        normalized,
        sex=fill_null(recode("sex", _SEX_CODES), _UNKNOWN),
        age_group_code=age_code,
        age_group=f"coalesce({recode('age_group', _AGE_LABELS)}, {age_code})",
    )


def normalize_lineage(exports: DataFrame) -> DataFrame:
    """Clean the preamble values and fill in their defaults."""
    return with_columns(
        exports,
        **{
            column: fill_null(normalize_whitespace(column), default)
            for column, default in _LINEAGE_DEFAULTS.items()
        },
        source_file=normalize_whitespace("source_file"),
        source_location=normalize_whitespace("source_location"),
        source_export_date_raw=normalize_whitespace("export_date"),
    )


def _demographic_columns() -> dict[str, Sql]:
    band_id = map_lookup(
        "age_group_code", {code: band.id for code, band in _BANDS_BY_CODE.items()}
    )
    return sex_flags("sex", PORTAL_SEXES) | {
        "id_etario": band_id,
        "categoria_etaria": life_stage(band_id),
    }


def _provenance_columns() -> dict[str, Sql]:
    return {
        "source_export_ts": parse_export_timestamp("source_export_date_raw"),
        "privacy_class": literal(_PRIVACY_CLASS),
    }


def _harmonize_and_deduplicate(
    exports: DataFrame, key: tuple[str, ...], *order_by: str
) -> DataFrame:
    """Harmonise an export, deduplicate it deterministically by key, and add derived columns."""
    year = null_if_out_of_range("data_year", PLAUSIBLE_YEARS.first, utc_now().year + 1)
    harmonized = with_columns(
        normalize_lineage(harmonize_codes(exports)), data_year=year
    )
    deduplicated = deduplicate_by_key(
        harmonized, key, [*order_by, *_SOURCE_LINEAGE_FIELDS.names, "ingestion_ts"]
    )
    return with_columns(
        deduplicated,
        **_demographic_columns(),
        **_provenance_columns(),
        record_hash=record_hash(key, null_as=""),
    )


def conform_indicators(
    exports: DataFrame, *, blank_small_counts: bool = False
) -> DataFrame:
    """Conform raw death indicators to the staged schema, excluding ``id``, and flag small counts."""
    measures = {
        "deaths": null_if_out_of_range("deaths", 0, _MAX_VALID_COUNT),
        "pct_of_deaths": null_if_out_of_range("pct_of_deaths", 0, 100),
        "std_rate": null_if_out_of_range("std_rate"),
        "crude_rate": null_if_out_of_range("crude_rate"),
    }
    validated = with_columns(
        exports,
        indicator_code=f"upper({normalize_whitespace('indicator_code')})",
        indicator_name=normalize_whitespace("indicator_name"),
        **measures,
    )
    deduplicated = _harmonize_and_deduplicate(
        validated, _INDICATOR_KEY, *measures, "source_file", "indicator_name"
    )
    with_icd_group = with_columns(
        deduplicated, icd10_group=f"nullif({slug('indicator_name')}, '')"
    )
    flagged = flag_small_cells(with_icd_group, "deaths", blank=blank_small_counts)
    return STAGED_INDICATORS_SCHEMA.without("id").select(flagged)


def conform_population(exports: DataFrame) -> DataFrame:
    """Conform raw population counts to the staged schema, excluding ``id``, and drop overlapping age bands."""
    validated = with_columns(
        exports,
        population=null_if_out_of_range("population", 0, _MAX_VALID_COUNT),
        sensitive_cell_flag="false",
    )
    deduplicated = _harmonize_and_deduplicate(
        validated, _POPULATION_KEY, "population", "source_file"
    )
    non_overlapping = deduplicated.filter(
        f"NOT {is_in('age_group_code', _OVERLAPPING_BANDS)}"
    )
    return STAGED_POPULATION_SCHEMA.without("id").select(non_overlapping)


def _count_raw_values(exports: dict[str, DataFrame], *columns: str) -> DataFrame:
    """Count rows per combination of raw values, so that cleaning runs per combination rather than per row."""
    combined = union_sources(
        project(df, *columns, source_table=literal(table))
        for table, df in exports.items()
    )
    return aggregate(combined, "source_table", *columns, row_count="count(*)")


def count_code_usage(exports: dict[str, DataFrame]) -> DataFrame:
    """Count the rows in each raw export by harmonised sex and age code."""
    key = ("source_table", *_CODE_FIELDS.names)
    harmonized = harmonize_codes(_count_raw_values(exports, *_CODE_FIELDS.names))
    usage = aggregate(harmonized, *key, row_count="sum(row_count)")
    return project(usage, *key, **_demographic_columns(), row_count="row_count")


def count_lineage_usage(exports: dict[str, DataFrame]) -> DataFrame:
    """Count the rows in each raw export, grouped by the public lineage columns."""
    key = ("source_table", "source_file", "country_code", *_SOURCE_LINEAGE_FIELDS.names)
    normalized = normalize_lineage(
        _count_raw_values(exports, "source_file", *PREAMBLE_COLUMNS)
    )
    usage = aggregate(normalized, *key, row_count="sum(row_count)")
    return project(usage, *key, **_provenance_columns(), row_count="row_count")


def staged_indicators(raw: RawTables, *, blank_small_counts: bool = False) -> DataFrame:
    """Build the staged death indicators from the raw tables."""
    return conform_indicators(
        raw["indicator_deaths"], blank_small_counts=blank_small_counts
    )


def staged_population(raw: RawTables) -> DataFrame:
    """Build the staged population counts from the raw tables."""
    return conform_population(raw["population_counts"])
