"""Raw tables: uncleaned source data as delivered by each publisher, with lineage columns."""

from pyspark.sql import DataFrame, SparkSession

from vitalake.operators.relational import union_by_name
from vitalake.operators.schema import Schema
from vitalake.session import configure_session
from vitalake.sources.filesystem import exists
from vitalake.vocabulary import FIVE_YEAR_BANDS

# The columns of a registry delivery, in the publisher's order.
REGISTRY_COLUMNS = (
    "depreg",
    "mupreg",
    "mesreg",
    "anoreg",
    "depocu",
    "mupocu",
    "areag",
    "sexo",
    "diaocu",
    "mesocu",
    "anoocu",
    "edadif",
    "perdif",
    "puedif",
    "ecidif",
    "escodif",
    "ciuodif",
    "pnadif",
    "dnadif",
    "mnadif",
    "nacdif",
    "predif",
    "dredif",
    "mredif",
    "caudef",
    "asist",
    "ocur",
    "cerdef",
    "mredof",
)
# The union of the columns in all three crosstab header layouts.
CROSSTAB_COLUMNS = (
    "codigo",
    "sexo",
    "menores_de_1",
    "edad_1",
    "edad_2",
    "edad_3",
    "edad_4",
    "edad_1_a_4",
    "menores_de_5",
    *(f"edad_{band.lowest}_a_{band.highest}" for band in FIVE_YEAR_BANDS),
    "edad_85_y_mas",
    "no_especificada",
)
ESTIMATE_COLUMNS = (
    "population_group",
    "measure_name",
    "location_name",
    "sex",
    "age",
    "cause",
    "metric",
    "data_year",
    "val",
    "upper_bound",
    "lower_bound",
)
# File-level metadata that appears once above the header row of a portal export.
PREAMBLE_COLUMNS = (
    "country_code",
    "country_name",
    "region_code",
    "region_name",
    "export_date",
    "source_location",
)
INDICATOR_FIELDS = Schema(
    indicator_code="string",
    indicator_name="string",
    data_year="int",
    sex="string",
    age_group_code="string",
    age_group="string",
    deaths="double",
    pct_of_deaths="double",
    std_rate="double",
    crude_rate="double",
)
POPULATION_FIELDS = Schema(
    data_year="int",
    age_group_code="string",
    age_group="string",
    sex="string",
    population="double",
)

VARIABLES_FILE = "variables.csv"
CAUSES_FILE = "causes.csv"
DICTIONARY_TABLES = {
    VARIABLES_FILE: "dictionary_variables",
    CAUSES_FILE: "dictionary_causes",
}
COUNTS_TABLE = "annual_counts"
RATES_TABLE = "annual_rates"


def _string_fields(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


_INGESTION_TS_FIELD = {"ingestion_ts": "timestamp_ntz"}
_LINEAGE_FIELDS = _string_fields("source_file") | _INGESTION_TS_FIELD

RAW_SCHEMAS = {
    "registry_deaths": Schema(
        **_string_fields(*REGISTRY_COLUMNS), anio="int", **_LINEAGE_FIELDS
    ),
    "dictionary_lines": Schema(
        source_file="string", line_no="bigint", **_string_fields("c0", "c1", "c2")
    ),
    "cause_groups": Schema(
        **_string_fields("gbd_nombre", "gbd_code"),
        gbd_cause_id="bigint",
        icd_ranges="string",
        override_codes="array<string>",
        name_only_codes="array<string>",
    ),
    "short_list": Schema(
        **_string_fields("causa_codigo", "causa", "cie10", "gbd_code", "gbd_nombre")
    ),
    "country_codes": Schema(**_string_fields("country_name", "country_code")),
    "crosstab_deaths": Schema(
        **_string_fields(*CROSSTAB_COLUMNS, "source_file"),
        line_no="bigint",
        **_INGESTION_TS_FIELD,
    ),
    "report_cells": Schema(
        workbook="string", row_no="int", col_no="int", cell_text="string"
    ),
    "burden_estimates": Schema(**_string_fields(*ESTIMATE_COLUMNS), **_LINEAGE_FIELDS),
    "indicator_deaths": Schema(
        **INDICATOR_FIELDS.types, **_string_fields(*PREAMBLE_COLUMNS), **_LINEAGE_FIELDS
    ),
    "population_counts": Schema(
        **POPULATION_FIELDS.types,
        **_string_fields(*PREAMBLE_COLUMNS),
        **_LINEAGE_FIELDS,
    ),
    "ministry_series": Schema(
        **_string_fields(
            "source_table", "data_year", "total_deaths", "mortality_rate_per_1000"
        ),
        source_note="string",
        **_INGESTION_TS_FIELD,
    ),
    "department_population": Schema(
        area_id="bigint",
        department="string",
        data_year="int",
        population="bigint",
        **_LINEAGE_FIELDS,
    ),
    "landing_lines": Schema(file_path="string", line_no="bigint", line_text="string"),
}

# Tables that may also be stored as separate component tables, which is how ingestion writes them.
_COMPONENT_TABLES = {
    "dictionary_lines": tuple(DICTIONARY_TABLES.values()),
    "ministry_series": (COUNTS_TABLE, RATES_TABLE),
}
# Staging can run without dictionaries, but then decodes no values and adds no descriptions.
_OPTIONAL_TABLES = {"dictionary_lines"}


class RawTables:
    """Reads raw tables from ``folder``, where each is a file or directory named ``<table>.<format>``."""

    def __init__(
        self, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> None:
        self.spark = configure_session(spark)
        self.folder = str(folder).rstrip("/")
        self.file_format = file_format

    def __contains__(self, table: str) -> bool:
        return bool(self._paths(table))

    def __getitem__(self, table: str) -> DataFrame:
        """Read a table with its declared schema to avoid opening files for schema inference."""
        schema = RAW_SCHEMAS[table]
        paths = self._paths(table)
        if paths:
            return self.spark.read.load(paths, self.file_format, schema.ddl)
        if table in _OPTIONAL_TABLES:
            return union_by_name(self.spark, schema)
        raise FileNotFoundError(f"No raw table {table} in {self.folder}")

    def _paths(self, table: str) -> list[str]:
        for names in ((table,), _COMPONENT_TABLES.get(table, ())):
            paths = [f"{self.folder}/{name}.{self.file_format}" for name in names]
            if existing_paths := [path for path in paths if exists(self.spark, path)]:
                return existing_paths
        return []
