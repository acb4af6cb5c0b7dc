"""Staging of the death registry, the largest source: one row per death."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from vitalake.functions.causes import parse_icd_code
from vitalake.functions.dates import date_from_parts, month_number
from vitalake.functions.demography import (
    REGISTRY_SEXES,
    age_band,
    age_in_years,
    is_infant,
    life_stage,
    sex_flags,
)
from vitalake.functions.numbers import null_if_out_of_range, parse_bounded_int
from vitalake.functions.sql import Sql, let, literal
from vitalake.operators.relational import with_columns, project
from vitalake.operators.schema import Schema
from vitalake.operators.sizing import is_small, materialize, estimate_task_count
from vitalake.sources.partitioning import (
    TASK,
    repartition_evenly_by_file,
    colocate_by_file,
)
from vitalake.sources.raw import RawTables
from vitalake.staging.codebook import CODED_COLUMNS, LINE_BREAK, Codebook, load_codebook
from vitalake.staging.crosswalk import map_causes
from vitalake.vocabulary import HOME_COUNTRY, PLAUSIBLE_YEARS

STAGED_REGISTRY = Schema(
    id="bigint",
    pais_iso3="string",
    dep_registro="string",
    mun_registro="string",
    mes_registro="string",
    anio_registro="int",
    dep_ocurrencia="string",
    mun_ocurrencia="string",
    dia_ocurrencia="int",
    mes_ocurrencia="string",
    mes_ocurrencia_num="int",
    anio_ocurrencia="int",
    fecha_ocurrencia="date",
    sexo="string",
    es_masculino="boolean",
    es_femenino="boolean",
    es_total="boolean",
    es_desconocido="boolean",
    edad="int",
    periodo_edad="string",
    es_menor_de_1_anio="boolean",
    id_etario="int",
    categoria_etaria="string",
    estado_civil="string",
    escolaridad="string",
    nacionalidad="string",
    pais_residencia="string",
    dep_residencia="string",
    mun_residencia="string",
    causa_cie10="string",
    cie10_code="string",
    cie10_nombre="string",
    gbd_code="string",
    gbd_nombre="string",
    gbd_cause_id="bigint",
    ocupacion="string",
    asistencia_medica="string",
    tipo_ocurrencia="string",
    anio="int",
    source_file="string",
    ingestion_ts="timestamp_ntz",
)

# Zone, community, birthplace, certifier and a second residence could together identify a person.
QUASI_IDENTIFIERS = (
    "areag",
    "puedif",
    "pnadif",
    "dnadif",
    "mnadif",
    "cerdef",
    "mredof",
)
_MIN_DAYS_IN_MONTH = 28


def parse_deaths(
    deaths: DataFrame, codebook: Codebook, *extra_columns: str
) -> DataFrame:
    """Parse raw death records, keeping only the values that distinguish staged rows.

    Coded columns are standardised. ``extra_columns`` lists raw columns to pass through.
    """
    return project(
        codebook.standardize(deaths.drop(*QUASI_IDENTIFIERS)),
        *codebook.columns,
        *extra_columns,
        "source_file",
        "ingestion_ts",
        anio=null_if_out_of_range("anio", *PLAUSIBLE_YEARS),
        anio_registro=parse_bounded_int("anoreg", *PLAUSIBLE_YEARS),
        anio_ocurrencia=parse_bounded_int("anoocu", *PLAUSIBLE_YEARS),
        dia_ocurrencia=parse_bounded_int("diaocu", 1, 31),
        edad=age_in_years("edadif", codebook.label("perdif")),
        cie10_code=parse_icd_code("caudef"),
    )


def pack_codes(parsed: DataFrame) -> DataFrame:
    """Concatenate the coded columns into one short string, which halves the shuffle cost."""
    other_columns = [column for column in parsed.columns if column not in CODED_COLUMNS]
    return project(
        parsed,
        *other_columns,
        codes=f"concat_ws({LINE_BREAK}, {', '.join(CODED_COLUMNS)})",
    )


def unpack_codes(packed: DataFrame) -> DataFrame:
    """Reverse :func:`pack_codes`. A generator blocks predicate pushdown, which would repeat the decoding."""
    other_columns = [column for column in packed.columns if column != "codes"]
    split_df = project(
        packed, *other_columns, codes=f"explode(array(split(codes, {LINE_BREAK})))"
    )
    code_exprs = {
        column: f"get(codes, {position})"
        for position, column in enumerate(CODED_COLUMNS)
    }
    return project(split_df, *other_columns, **code_exprs)


def deduplicate_deaths(parsed: DataFrame, *, by_file: bool = False) -> DataFrame:
    """Deduplicate parsed death records within each source file.

    Nearly all records are unique, so map-side deduplication would only hold a whole input split in
    memory. Instead, a large table is counted and repartitioned into partitions of bounded size before
    duplicates are dropped. With ``by_file``, the same shuffle also co-locates each file's rows.
    """
    is_packed = "codes" in parsed.columns
    packed = parsed if is_packed else pack_codes(parsed)
    if by_file:
        packed = repartition_evenly_by_file(packed, packed.columns)
    elif not is_small(source_files := parsed.select("source_file")):
        packed = packed.repartition(
            estimate_task_count(parsed.sparkSession, source_files.count()),
            *packed.columns,
        )
    deduplicated = packed.distinct().drop(TASK)
    # Both branches use a generator to block pushdown of later label filters, which would repeat the decoding.
    return (
        with_columns(deduplicated, codes="explode(array(codes))")
        if is_packed
        else unpack_codes(deduplicated)
    )


def build_fingerprint_expr(columns: Iterable[str]) -> Sql:
    """Build a SHA-256 fingerprint for comparing parsed death records on the given columns."""
    # Only the file name can contain a line break, so the concatenated string is unambiguous.
    values = ", ".join(f"coalesce(string({column}), '')" for column in sorted(columns))
    return f"unhex(sha2(concat_ws({LINE_BREAK}, {values}), 256))"


def label_deaths(parsed: DataFrame, codebook: Codebook) -> DataFrame:
    """Add labels to parsed death records and derive the date, sex flags and age band.

    Uses a single projection because these rows are too wide for Spark to fuse multiple projections,
    and each one would copy every row.
    """
    other_columns = [
        column for column in parsed.columns if column not in codebook.columns
    ]
    labels = {
        spec.staged_name: codebook.label(column)
        for column, spec in CODED_COLUMNS.items()
    }
    month = codebook.from_label("mesocu", month_number)
    band_id = age_band("edad")
    unchecked_date = f"make_date(anio_ocurrencia, {month}, dia_ocurrencia)"
    checked_date = let(
        "mes",
        month,
        lambda month_ref: date_from_parts(
            "anio_ocurrencia", month_ref, "dia_ocurrencia"
        ),
    )
    return project(
        parsed,
        *other_columns,
        **labels,
        mes_ocurrencia_num=month,
        id_etario=band_id,
        fecha_ocurrencia=f"if(dia_ocurrencia > {_MIN_DAYS_IN_MONTH}, {checked_date}, {unchecked_date})",
        es_menor_de_1_anio=is_infant(labels["periodo_edad"]),
        categoria_etaria=life_stage(band_id),
        **sex_flags(labels["sexo"], REGISTRY_SEXES),
    )


class RegistryStager:
    """Stages any number of registry batches using one set of data dictionaries."""

    def __init__(self, dictionary_lines: DataFrame, cause_groups: DataFrame) -> None:
        self._dictionary_lines = dictionary_lines
        self._cause_groups = cause_groups
        self._codebook = load_codebook(dictionary_lines)

    @classmethod
    def from_raw(cls, raw: RawTables) -> "RegistryStager":
        """Create a stager from the raw dictionary and cause group tables."""
        return cls(raw["dictionary_lines"], raw["cause_groups"])

    def parse(self, deaths: DataFrame, *extra_columns: str) -> DataFrame:
        """Run the parsing step of :meth:`conform`; see :func:`parse_deaths`."""
        return parse_deaths(deaths, self._codebook, *extra_columns)

    def complete(self, parsed: DataFrame, *extra_columns: str) -> DataFrame:
        """Run the enrichment step of :meth:`conform`; return staged columns except ``id``, then ``extra_columns``."""
        return self._complete(parsed, self._codebook, *extra_columns)

    def conform(
        self, deaths: DataFrame, *, deduplicate: bool = True, by_file: bool = False
    ) -> DataFrame:
        """Conform raw death records to the staged schema, excluding ``id``.

        Records have no identifier, so two people in the same file who match on every column are treated
        as duplicates. ``deduplicate=False`` keeps both and needs no shuffle. ``by_file`` co-locates rows
        for a table partitioned by file, and does so before enrichment widens them.
        """
        if deduplicate:
            compact_codebook = self._codebook.compact()
            return self._complete(
                deduplicate_deaths(
                    parse_deaths(deaths, compact_codebook), by_file=by_file
                ),
                compact_codebook,
            )
        parsed = self.parse(deaths)
        return self.complete(colocate_by_file(parsed) if by_file else parsed)

    def _complete(
        self, parsed: DataFrame, codebook: Codebook, *extra_columns: str
    ) -> DataFrame:
        with_causes = map_causes(parsed, self._dictionary_lines, self._cause_groups)
        labelled = label_deaths(with_causes, codebook)
        staged = with_columns(
            labelled, pais_iso3=literal(HOME_COUNTRY.code), causa_cie10="cie10_code"
        )
        return project(staged, *STAGED_REGISTRY.without("id").names, *extra_columns)


def staged_registry(raw: RawTables, *, deduplicate: bool = True) -> DataFrame:
    """Build the staged rows for the full raw registry."""
    return RegistryStager.from_raw(raw).conform(
        raw["registry_deaths"], deduplicate=deduplicate
    )


def filter_registry_through_year(
    raw: RawTables, staged: DataFrame, last_year: int
) -> DataFrame:
    """Return the result of staging only file years through ``last_year``, reusing the full ``staged`` registry.

    Records from different years are never duplicates, so they need not be decoded again. Records
    with an implausible year are the exception: staging nulls the year whether it is too early or
    too late, so they are restaged from the raw table.
    """
    min_year, max_year = PLAUSIBLE_YEARS
    year_filter = f"anio <= {literal(last_year)}"
    invalid_year_df = (
        raw["registry_deaths"]
        .filter(year_filter)
        .filter(f"anio < {min_year} OR anio > {max_year}")
    )
    valid_year_df = project(
        staged.filter(year_filter), *STAGED_REGISTRY.without("id").names
    )
    if invalid_year_df.isEmpty():
        return valid_year_df
    return valid_year_df.unionByName(
        materialize(RegistryStager.from_raw(raw).conform(invalid_year_df))
    )
