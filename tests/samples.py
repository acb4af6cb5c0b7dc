"""Sample registry records and lookup tables. All deaths, places and causes are synthetic."""

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_raw_df
from vitalake.sources.lake import Lake
from vitalake.staging.registry import RegistryStager

VARIABLES = [
    ("Departamento de ocurrencia", "1", "Sololá"),
    (None, "2", "Izabal"),
    (None, "9", "Ignorado"),
    ("Sexo del difunto(a)", "1", "Hombre"),
    (None, "2", "Mujer"),
    ("Periodo de edad del difunto(a)", "2", "1 a 11 meses"),
    (None, "3", "Años"),
]
CAUSES = [("I219", "Infarto", None)]
GROUPS = [
    {
        "gbd_nombre": "Heart",
        "gbd_code": "G1",
        "gbd_cause_id": 7,
        "icd_ranges": "I00-I99",
    }
]


def dictionary(
    spark: SparkSession,
    variables: list[tuple] = VARIABLES,
    causes: list[tuple] = CAUSES,
) -> DataFrame:
    """Build the raw ``dictionary_lines`` table from the three-column rows of the variables and causes files."""
    lines = [
        {"source_file": file_name, "c0": c0, "c1": c1, "c2": c2}
        for file_name, file_rows in (
            ("variables.csv", variables),
            ("causes.csv", causes),
        )
        for c0, c1, c2 in file_rows
    ]
    return make_raw_df(spark, "dictionary_lines", *lines)


def make_stager(spark: SparkSession) -> RegistryStager:
    """Create a registry stager that uses the sample dictionaries."""
    return RegistryStager(
        dictionary(spark), make_raw_df(spark, "cause_groups", *GROUPS)
    )


def write_lookups(lake: Lake) -> None:
    """Write the sample dictionaries and cause groups to the lake's raw layer."""
    lake.replace("raw.dictionary_lines", dictionary(lake.spark))
    lake.replace("raw.cause_groups", make_raw_df(lake.spark, "cause_groups", *GROUPS))


def deaths(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one raw death record per dict of overrides, using default values for the other columns."""
    defaults = {
        "depocu": "1",
        "sexo": "1",
        "caudef": "I219",
        "edadif": "70",
        "perdif": "3",
        "diaocu": "15",
        "mesocu": "8",
        "anoocu": "2020",
        "anoreg": "2020",
    }
    return make_raw_df(
        spark, "registry_deaths", *(defaults | override for override in overrides)
    )
