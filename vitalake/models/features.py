"""Feature tables for model training."""

from pyspark.sql import DataFrame

from vitalake.functions.causes import CHAPTERS, cause_chapter
from vitalake.functions.dates import is_pre_covid
from vitalake.functions.demography import REGISTRY_SEXES, sex_name
from vitalake.functions.sql import literal, fill_null
from vitalake.functions.text import fold_accents, slugify_constant
from vitalake.operators.relational import (
    aggregate,
    with_columns,
    project,
    union_sources,
)
from vitalake.session import map_concurrently
from vitalake.sources.lake import Lake
from vitalake.vocabulary import NO_MONTH

FEATURE_TABLE = "features.deaths"
SHARE_TABLES = {"pre": "features.shares_pre", "post": "features.shares_post"}

NUMERIC_FEATURES = ("anio", "mes")
CATEGORICAL_FEATURES = ("departamento", "causa_capitulo", "sexo", "grupo_edad")
FEATURE_KEY = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
SHARE_COLUMNS = {f"pct_{slugify_constant(chapter)}": chapter for chapter in CHAPTERS}


def feature_table(deaths_df: DataFrame) -> DataFrame:
    """Count deaths with a known year and department by month, department, cause chapter, sex and age group."""
    dimensions_df = project(
        deaths_df.filter("anio_ocurrencia IS NOT NULL AND dep_ocurrencia IS NOT NULL"),
        anio="anio_ocurrencia",
        mes=fill_null("mes_ocurrencia_num", NO_MONTH),
        es_pre_covid=is_pre_covid("anio_ocurrencia"),
        departamento=fold_accents("dep_ocurrencia"),
        causa_capitulo=cause_chapter("cie10_code"),
        sexo=sex_name("sexo", REGISTRY_SEXES),
        grupo_edad="categoria_etaria",
    )
    return aggregate(dimensions_df, *dimensions_df.columns, defunciones="count(*)")


def share_matrix(features_df: DataFrame) -> DataFrame:
    """Compute each cause chapter's share of deaths (0 to 1) by department and pre/post-COVID period."""
    share_exprs = {
        column: f"sum(if(causa_capitulo = {literal(chapter)}, defunciones, 0)) / sum(defunciones)"
        for column, chapter in SHARE_COLUMNS.items()
    }
    periods_df = with_columns(features_df, periodo="if(es_pre_covid, 'pre', 'post')")
    return aggregate(periods_df, "periodo", "departamento", **share_exprs)


def build_feature_table(
    lake: Lake, deaths_df: DataFrame, export_format: str = "parquet"
) -> DataFrame:
    """Overwrite the feature table and export it as ``"parquet"`` or ``"csv"``."""
    stored_df = lake.replace(FEATURE_TABLE, feature_table(deaths_df))
    lake.export(FEATURE_TABLE, [export_format])
    return stored_df


def build_share_tables(lake: Lake, features_df: DataFrame) -> DataFrame:
    """Overwrite and export one wide share table per period, and return their union."""
    shares_df = share_matrix(features_df)

    def write_period_table(period: str) -> DataFrame:
        stored_df = lake.replace(
            SHARE_TABLES[period], shares_df.filter(f"periodo = {literal(period)}")
        )
        lake.export(SHARE_TABLES[period])
        return stored_df

    return union_sources(
        map_concurrently(lake.spark, write_period_table, SHARE_TABLES).values()
    )
