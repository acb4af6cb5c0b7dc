"""Death counts over individual records or pre-aggregated rows weighted by ``defuncion``."""

from pyspark.sql import DataFrame

from vitalake.functions.sql import Sql, literal
from vitalake.operators.relational import aggregate, with_columns, project
from vitalake.vocabulary import NO_CODE, NO_MONTH, NOT_APPLICABLE, UNKNOWN_ID

WEIGHT_COLUMN = "defuncion"
# Grouping columns required by the trend, ranking and rate reports.
_REPORT_COLUMNS = (
    "pais_iso3",
    "anio_ocurrencia",
    "mes_ocurrencia_num",
    "dep_ocurrencia",
    "gbd_nombre",
    "sexo",
    "id_etario",
    "categoria_etaria",
)
# Placeholder values that the registry view uses for nulls in the staged table.
_NULL_PLACEHOLDERS = {
    "anio_ocurrencia": UNKNOWN_ID,
    "mes_ocurrencia_num": NO_MONTH,
    "dep_ocurrencia": NOT_APPLICABLE,
    "mun_ocurrencia": NOT_APPLICABLE,
    "gbd_nombre": NOT_APPLICABLE,
    "cie10_code": NO_CODE,
}


def get_row_weight(deaths: DataFrame) -> Sql:
    """Return the SQL expression for deaths per row: the weight column if present, otherwise 1."""
    return WEIGHT_COLUMN if WEIGHT_COLUMN in deaths.columns else "1L"


def count_deaths(deaths: DataFrame, /, *keys: str, **key_exprs: Sql) -> DataFrame:
    """Count deaths as ``defunciones``, grouped by the given columns and named expressions."""
    weighted_df = project(
        deaths, *keys, **key_exprs, defunciones=get_row_weight(deaths)
    )
    return aggregate(weighted_df, *keys, *key_exprs, defunciones="sum(defunciones)")


def preaggregate_deaths(deaths: DataFrame) -> DataFrame:
    """Pre-aggregate deaths into a bounded number of weighted rows that yield the same trends, rankings and rates."""
    return count_deaths(deaths, *_REPORT_COLUMNS).withColumnRenamed(
        "defunciones", WEIGHT_COLUMN
    )


def deaths_from_registry_view(registry_view: DataFrame) -> DataFrame:
    """Map the warehouse registry view to staging column names and nulls, as input for the death reports."""
    nullif_exprs = {
        column: f"nullif({column}, {literal(placeholder)})"
        for column, placeholder in _NULL_PLACEHOLDERS.items()
    }
    return with_columns(registry_view, **nullif_exprs, sexo="sexo_nombre")
