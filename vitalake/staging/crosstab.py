"""Staging of the wide yearly cross-tabs: one row per file, cause, sex and age band."""

from collections.abc import Iterable
from typing import Literal

from pyspark.sql import DataFrame

from vitalake.functions.causes import parse_icd_code
from vitalake.functions.dates import year_from_file_name
from vitalake.functions.demography import CROSSTAB_SEXES, sex_flags
from vitalake.functions.numbers import null_if_out_of_range, number, truncate_to_bigint
from vitalake.functions.sql import Constant, Sql, null_unless, literal, literals, is_in
from vitalake.functions.text import null_unless_matches, matches, record_hash
from vitalake.operators.records import deduplicate_by_key
from vitalake.operators.relational import (
    aggregate,
    with_columns,
    project,
    union_sources,
)
from vitalake.operators.schema import Schema
from vitalake.operators.sizing import broadcast_if_small
from vitalake.sources.raw import RawTables
from vitalake.vocabulary import (
    CROSSTAB_COUNTRY,
    FIVE_YEAR_BANDS,
    INFANTS,
    OLDEST_AGE_BAND,
    ONE_TO_FOUR,
    PLAUSIBLE_YEARS,
    UNKNOWN_AGE,
)

STAGED_CROSSTAB_SCHEMA = Schema(
    id="bigint",
    pais="string",
    pais_iso3="string",
    sexo="string",
    es_masculino="boolean",
    es_femenino="boolean",
    es_total="boolean",
    es_desconocido="boolean",
    grupo_edad="string",
    id_etario="int",
    categoria_etaria="string",
    causa_codigo="string",
    causa="string",
    cie10_code="string",
    cie10_nombre="string",
    gbd_code="string",
    gbd_nombre="string",
    gbd_cause_id="bigint",
    nivel="string",
    anio="int",
    defunciones="bigint",
    source_file="string",
    record_hash="string",
    ingestion_ts="timestamp_ntz",
)

# Source age columns for each band. "menores_de_5" is excluded because it is a subtotal.
BAND_COLUMNS = {
    INFANTS: ("menores_de_1",),
    ONE_TO_FOUR: ("edad_1", "edad_2", "edad_3", "edad_4", "edad_1_a_4"),
    **{band: (f"edad_{band.lowest}_a_{band.highest}",) for band in FIVE_YEAR_BANDS},
    OLDEST_AGE_BAND: ("edad_85_y_mas",),
    UNKNOWN_AGE: ("no_especificada",),
}
AGE_COLUMNS = tuple(column for columns in BAND_COLUMNS.values() for column in columns)
ROW_KEY = ("source_file", "codigo", "sexo")
FILE_SUFFIX = "_csv.csv"

_BAND_TOTAL_COLUMNS = {f"band_{band.id}": band for band in BAND_COLUMNS}
_MISSING_CODE_MARKERS = ("-", "..", "Ignorado", "ignorado", "IGNORADO")
_SHORT_LIST_CODE_PATTERN = "[A-Z0-9][A-Z0-9 .-]*( y [A-Z0-9][A-Z0-9 .-]*)?"
# Codes that represent a group of other codes.
_GROUP_CODE_PATTERN = "[0-9]{3}-[0-9]{3}|095|U00-12|U00-U85"

type Repeats = Literal["sum", "first"]


def filter_single_sex_rows(crosstabs: DataFrame) -> DataFrame:
    """Keep rows labelled with a single sex. Other rows may be totals, which would double-count deaths."""
    return crosstabs.filter(is_in("sexo", CROSSTAB_SEXES))


def _band_total(columns: tuple[str, ...]) -> Sql:
    """Build an aggregate expression that sums the given columns, or is null if all values are null."""
    sums = [f"sum({column})" for column in columns]
    total = " + ".join(f"coalesce({term}, 0)" for term in sums)
    return (
        null_unless(total, f"coalesce({', '.join(sums)}) IS NOT NULL")
        if sums[1:]
        else sums[0]
    )


def _aggregate_by_key(crosstabs: DataFrame, on_duplicate: Repeats) -> DataFrame:
    """Aggregate to one wide row per key. Doing so before unpivoting shuffles 20x fewer rows."""
    df = filter_single_sex_rows(crosstabs)
    if on_duplicate == "first":
        df = deduplicate_by_key(df, ROW_KEY, ["line_no"])
    parsed = project(
        df,
        *ROW_KEY,
        "ingestion_ts",
        **{column: number(column) for column in AGE_COLUMNS},
    )
    totals = {
        name: truncate_to_bigint(_band_total(BAND_COLUMNS[band]))
        for name, band in _BAND_TOTAL_COLUMNS.items()
    }
    year = null_if_out_of_range(
        year_from_file_name("source_file", FILE_SUFFIX), *PLAUSIBLE_YEARS
    )
    return aggregate(
        parsed, *ROW_KEY, anio=year, ingestion_ts="max(ingestion_ts)", **totals
    )


def _pack_band_totals(wide_df: DataFrame) -> DataFrame:
    """Pack the band totals into a ``totals`` array, with ``first_band`` as its starting band index."""
    other_columns = [
        column for column in wide_df.columns if column not in _BAND_TOTAL_COLUMNS
    ]
    return project(
        wide_df,
        *other_columns,
        first_band="0",
        totals=f"array({', '.join(_BAND_TOTAL_COLUMNS)})",
    )


def _lookup_by_band(values: Iterable[Constant]) -> Sql:
    return f"get(array({literals(values)}), first_band + band)"


def _explode_bands(packed: DataFrame) -> DataFrame:
    # The arrays are never empty, but with a non-outer generator Spark would infer a filter on all 20
    # totals and spend minutes planning its aliased variants.
    long_df = packed.selectExpr(
        "*", "posexplode_outer(totals) AS (band, defunciones)"
    ).drop("totals")
    ids = (band.id for band in BAND_COLUMNS)
    labels = (band.label for band in BAND_COLUMNS)
    return with_columns(
        long_df, id_etario=_lookup_by_band(ids), grupo_edad=_lookup_by_band(labels)
    )


def unpivot_bands(crosstabs: DataFrame, on_duplicate: Repeats = "sum") -> DataFrame:
    """Unpivot the age columns of all three layouts into rows for the 20 standard age bands.

    Sub-cause rows follow their parent's subtotal and reuse its code. ``on_duplicate="sum"`` sums
    these rows; ``"first"`` keeps only the subtotal.
    """
    long_df = _explode_bands(
        _pack_band_totals(_aggregate_by_key(crosstabs, on_duplicate))
    )
    return project(
        long_df,
        *ROW_KEY,
        "id_etario",
        "grupo_edad",
        "anio",
        "defunciones",
        "ingestion_ts",
    )


def map_short_list(
    df: DataFrame, short_list: DataFrame, cause_groups: DataFrame
) -> DataFrame:
    """Validate each row's ``codigo`` and add its level, name, ICD-10 code and cause group."""
    causes = project(
        short_list,
        "causa",
        "gbd_code",
        "gbd_nombre",
        codigo="causa_codigo",
        cie10_code=parse_icd_code("cie10"),
    )
    validated = with_columns(
        df,
        codigo="trim(codigo)",
        causa_codigo=null_unless_matches("trim(codigo)", _SHORT_LIST_CODE_PATTERN),
        is_group=matches("trim(codigo)", _GROUP_CODE_PATTERN),
    )
    with_causes = validated.join(broadcast_if_small(causes), "codigo", "left")
    return with_causes.join(
        broadcast_if_small(project(cause_groups, "gbd_nombre", "gbd_cause_id")),
        "gbd_nombre",
        "left",
    )


def conform_crosstabs(
    crosstabs: DataFrame,
    short_list: DataFrame,
    cause_groups: DataFrame,
    on_duplicate: Repeats = "sum",
) -> DataFrame:
    """Conform raw cross-tabs to the staged schema, excluding ``id``.

    Placeholder codes are treated as missing. Only those rows can become duplicates, so only they
    are shuffled again for deduplication. Unpivoting happens last, so that values shared across
    bands are computed once and each staged row is built once.
    """
    has_code = f"{is_in('codigo', _MISSING_CODE_MARKERS)} IS FALSE"
    coded = map_short_list(
        _aggregate_by_key(crosstabs.filter(has_code), on_duplicate),
        short_list,
        cause_groups,
    )
    uncoded = _aggregate_by_key(
        crosstabs.filter(f"NOT ({has_code})"), on_duplicate
    ).drop("codigo")
    uncoded_bands = with_columns(
        _explode_bands(_pack_band_totals(uncoded)).distinct(),
        first_band="band",
        totals="array(defunciones)",
    )
    combined = union_sources(
        [
            _pack_band_totals(coded),
            project(uncoded_bands, *_pack_band_totals(uncoded).columns),
        ]
    )
    enriched = with_columns(
        _explode_bands(with_columns(combined, **sex_flags("sexo", CROSSTAB_SEXES))),
        pais=literal(CROSSTAB_COUNTRY.name),
        pais_iso3=literal(CROSSTAB_COUNTRY.code),
        categoria_etaria=_lookup_by_band(band.life_stage for band in BAND_COLUMNS),
        cie10_nombre="causa",
        nivel="if(is_group, 'grupo', 'simple')",
        defunciones=null_unless("defunciones", "defunciones >= 0"),
        record_hash=record_hash(["anio", "causa_codigo", "sexo", "grupo_edad"]),
    )
    return STAGED_CROSSTAB_SCHEMA.without("id").select(enriched)


def staged_crosstab(raw: RawTables, on_duplicate: Repeats = "sum") -> DataFrame:
    """Build the staged cross-tab rows from the raw tables."""
    return conform_crosstabs(
        raw["crosstab_deaths"], raw["short_list"], raw["cause_groups"], on_duplicate
    )
