"""Entry points that run staging jobs and their individual steps on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from vitalake.functions.causes import parse_icd_code
from vitalake.functions.demography import band_label
from vitalake.operators.relational import project
from vitalake.sources.lake import Lake
from vitalake.sources.raw import RawTables
from vitalake.staging import crosstab, crosswalk, dictionaries, jobs, portal
from vitalake.staging.codebook import CODED_COLUMNS, load_codebook
from vitalake.staging.registry import label_deaths, parse_deaths


def stage_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the registry as one typed row per distinct death, with conformed age, sex and cause."""
    return jobs.stage_registry(Lake.scratch(spark), RawTables(spark, data_dir))


def stage_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the wide cross-tabs in long format, with conformed cause, sex and age band."""
    return jobs.stage_crosstab(Lake.scratch(spark), RawTables(spark, data_dir))


def stage_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage complete estimates for known countries, with typed columns and validated bounds."""
    return jobs.stage_estimates(Lake.scratch(spark), RawTables(spark, data_dir))


def stage_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the portal's death indicators, deduplicated by key, with small counts flagged."""
    return jobs.stage_indicators(Lake.scratch(spark), RawTables(spark, data_dir))


def stage_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the portal's population counts, deduplicated by key, without overlapping age bands."""
    return jobs.stage_population(Lake.scratch(spark), RawTables(spark, data_dir))


def stage_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the ministry's annual counts and its rates per 100,000."""
    return jobs.stage_annual(Lake.scratch(spark), RawTables(spark, data_dir))


def fill_block_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label for each registry variable and code."""
    return dictionaries.parse_block_dictionary(
        RawTables(spark, data_dir)["dictionary_lines"]
    )


def build_range_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map ICD-10 prefixes to cause groups, omitting ambiguous prefixes."""
    return crosswalk.build_range_crosswalk(RawTables(spark, data_dir)["cause_groups"])


def _load_labelled_deaths(spark: SparkSession, data_dir: str, *kept: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    codebook = load_codebook(raw["dictionary_lines"])
    return label_deaths(parse_deaths(raw["registry_deaths"], codebook, *kept), codebook)


def decode_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each raw death record's coded columns into labels that are consistent across years."""
    label_columns = [spec.staged_name for spec in CODED_COLUMNS.values()]
    return project(
        _load_labelled_deaths(spark, data_dir), *label_columns, "source_file"
    )


def parse_registry_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate the years, month, day and date of each raw death record."""
    return project(
        _load_labelled_deaths(spark, data_dir),
        "anio",
        "anio_registro",
        "anio_ocurrencia",
        "mes_ocurrencia_num",
        "dia_ocurrencia",
        "fecha_ocurrencia",
        "source_file",
    )


def band_registry_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw death record's reported age with its age in years, age band and life stage."""
    return project(
        _load_labelled_deaths(spark, data_dir, "edadif"),
        "edadif",
        "periodo_edad",
        "edad",
        "es_menor_de_1_anio",
        "id_etario",
        grupo_edad=band_label("id_etario"),
        categoria_etaria="categoria_etaria",
    )


def map_registry_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw death record's reported cause with its ICD-10 code, description and cause group."""
    raw = RawTables(spark, data_dir)
    cause_codes = project(
        raw["registry_deaths"], "caudef", cie10_code=parse_icd_code("caudef")
    )
    return project(
        crosswalk.map_causes(cause_codes, raw["dictionary_lines"], raw["cause_groups"]),
        "caudef",
        "cie10_code",
        "cie10_nombre",
        "tier",
        "gbd_code",
        "gbd_nombre",
        "gbd_cause_id",
    )


def unpivot_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the cross-tabs into death counts for each of the 20 standard age bands."""
    return crosstab.unpivot_bands(RawTables(spark, data_dir)["crosstab_deaths"])


def _load_portal_exports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    raw = RawTables(spark, data_dir)
    return {table: raw[table] for table in ("indicator_deaths", "population_counts")}


def harmonize_portal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard sex and age codes that the portal's rows map to, with row counts."""
    return portal.count_code_usage(_load_portal_exports(spark, data_dir))


def promote_export_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portal file's export location and time as public lineage columns."""
    return portal.count_lineage_usage(_load_portal_exports(spark, data_dir))
