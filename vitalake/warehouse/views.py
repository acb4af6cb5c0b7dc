"""Four denormalized views for dashboards.

Each is a SQL template with ``{table}`` placeholders, so one definition serves as both a catalog
view over persisted tables and a DataFrame transformation. The three small views preserve their
publishers' country and cause names, which the conformed dimensions merge. They are therefore built
from the staging layer and materialized in the warehouse, isolating them from later staging runs.
"""

from string import Formatter

from pyspark.sql import DataFrame

from vitalake.functions.dates import is_pre_covid, month_start, period_label, year_start
from vitalake.functions.demography import (
    ESTIMATE_SEXES,
    PORTAL_SEXES,
    band_label,
    is_additive,
    life_stage,
    sex_name,
)
from vitalake.functions.sql import literal, is_in, fill_null
from vitalake.session import map_concurrently
from vitalake.sources.lake import Lake
from vitalake.staging.annual import IS_COUNT, IS_RATE
from vitalake.staging.estimates import COUNT_METRIC, DEATHS_MEASURE
from vitalake.staging.jobs import read_staged
from vitalake.vocabulary import (
    HOME_COUNTRY,
    NOT_APPLICABLE,
    REGION_COUNTRIES,
    UNKNOWN_ID,
)
from vitalake.warehouse.model import get_qualified_table_name

_REGISTRY_SQL = f"""
SELECT id_geografia, id_tiempo, id_causa, id_etario, id_genero, id_ine_perfil, defuncion,
       pais_iso3, pais_nombre, dep_ocurrencia, mun_ocurrencia,
       anio_ocurrencia, mes_ocurrencia, mes_ocurrencia_num, es_pre_covid,
       {period_label("es_pre_covid")} AS pre_post_covid,
       cie10_code, cie10_nombre, gbd_code, gbd_nombre,
       grupo_edad, categoria_etaria, sexo_nombre, estado_civil, escolaridad, asistencia_medica,
       {year_start("anio_ocurrencia")} AS fecha_anio,
       {month_start("anio_ocurrencia", "mes_ocurrencia_num")} AS fecha_mes
FROM {{fact_registry}}
JOIN {{dim_geography}} USING (id_geografia)
JOIN {{dim_time}} USING (id_tiempo)
JOIN {{dim_cause}} USING (id_causa)
JOIN {{dim_age}} USING (id_etario)
JOIN {{dim_sex}} USING (id_genero)
JOIN {{dim_registry_profile}} USING (id_ine_perfil)
"""

_NATIONAL_SQL = f"""
WITH counts AS (
    SELECT {fill_null("anio", UNKNOWN_ID)} AS anio_ocurrencia, defunciones FROM {{annual_counts}}
), rates AS (
    SELECT {fill_null("anio", UNKNOWN_ID)} AS anio_ocurrencia, tasa_por_100k FROM {{annual_rates}}
)
SELECT anio_ocurrencia,
       {is_pre_covid("anio_ocurrencia")} AS es_pre_covid,
       {literal(HOME_COUNTRY.code)} AS pais_iso3,
       {literal(HOME_COUNTRY.name)} AS pais_nombre,
       defunciones, tasa_por_100k,
       {year_start("anio_ocurrencia")} AS fecha_anio
FROM counts FULL JOIN rates USING (anio_ocurrencia)
"""

# The countries CTE is safe to broadcast: it has one row per country in the region.
_REGIONAL_SQL = f"""
WITH regional AS (
    SELECT * FROM {{estimates}} WHERE {is_in("pais_iso3", REGION_COUNTRIES)}
), countries AS (
    SELECT pais_iso3, min(pais) AS pais_nombre FROM regional GROUP BY pais_iso3
)
SELECT /*+ BROADCAST(countries) */
       anio AS anio_ocurrencia,
       {is_pre_covid("anio")} AS es_pre_covid,
       pais_iso3, pais_nombre,
       {fill_null("gbd_nombre", NOT_APPLICABLE)} AS gbd_nombre,
       {sex_name("sexo", ESTIMATE_SEXES)} AS sexo_nombre,
       metrica, medida, valor, limite_inferior, limite_superior,
       {year_start("anio")} AS fecha_anio
FROM regional JOIN countries USING (pais_iso3)
WHERE metrica = {literal(COUNT_METRIC)} AND medida = {literal(DEATHS_MEASURE)}
"""

_POPULATION_SQL = f"""
SELECT {fill_null("data_year", UNKNOWN_ID)} AS anio_ocurrencia,
       country_code AS pais_iso3,
       {sex_name("sex", PORTAL_SEXES)} AS sexo_nombre,
       {band_label("id_etario")} AS grupo_edad,
       {life_stage("id_etario")} AS categoria_etaria,
       population,
       {year_start("data_year")} AS fecha_anio
FROM {{population}}
WHERE country_code = {literal(HOME_COUNTRY.code)} AND {is_additive("sex", "id_etario", PORTAL_SEXES)}
"""

VIEWS = {
    "view_registry": _REGISTRY_SQL,
    "view_national": _NATIONAL_SQL,
    "view_regional": _REGIONAL_SQL,
    "view_population": _POPULATION_SQL,
}


def get_view_dependencies(view_name: str) -> list[str]:
    """Return the warehouse and staging tables that a view's SQL template references."""
    return [table for _, table, _, _ in Formatter().parse(VIEWS[view_name]) if table]


def build_registry_view(
    fact_df: DataFrame, dimensions: dict[str, DataFrame]
) -> DataFrame:
    """Join the registry fact table to six dimensions to add their attributes."""
    tables = dimensions | {"fact_registry": fact_df}
    dependencies = {
        table: tables[table] for table in get_view_dependencies("view_registry")
    }
    return fact_df.sparkSession.sql(_REGISTRY_SQL, **dependencies)


def read_registry_view(lake: Lake) -> DataFrame:
    """Run the :func:`build_registry_view` query against the lake's warehouse tables."""
    return lake.spark.sql(
        _REGISTRY_SQL,
        **{
            table: lake[get_qualified_table_name(table)]
            for table in get_view_dependencies("view_registry")
        },
    )


def national_view(annual: DataFrame) -> DataFrame:
    """Join the ministry's annual death counts and rates by year."""
    counts_df = annual.filter(IS_COUNT)
    rates_df = annual.filter(IS_RATE)
    return annual.sparkSession.sql(
        _NATIONAL_SQL, annual_counts=counts_df, annual_rates=rates_df
    )


def regional_view(estimates: DataFrame) -> DataFrame:
    """Return the region's estimated death counts, which are the only additive estimates."""
    return estimates.sparkSession.sql(_REGIONAL_SQL, estimates=estimates)


def population_view(population: DataFrame) -> DataFrame:
    """Return the home country's population, excluding total rows, as the denominator for death rates."""
    return population.sparkSession.sql(_POPULATION_SQL, population=population)


# Maps each small view to its builder function and staged source.
_STAGE_BACKED_VIEWS = {
    "view_national": (national_view, "annual"),
    "view_regional": (regional_view, "estimates"),
    "view_population": (population_view, "population"),
}


def _get_backing_table_name(view_name: str) -> str:
    return get_qualified_table_name(f"{view_name}_rows")


def _get_warehouse_tables(view_name: str) -> dict[str, str]:
    """Map a view's SQL placeholders to qualified warehouse table names."""
    if view_name in _STAGE_BACKED_VIEWS:
        return {"rows": _get_backing_table_name(view_name)}
    return {
        table: get_qualified_table_name(table)
        for table in get_view_dependencies(view_name)
    }


def _get_warehouse_view_sql(view_name: str) -> str:
    return (
        "SELECT * FROM {rows}" if view_name in _STAGE_BACKED_VIEWS else VIEWS[view_name]
    )


def create_catalog_views(lake: Lake) -> dict[str, DataFrame]:
    """Create or replace each catalog view whose underlying warehouse tables exist."""

    def create_view(view_name: str) -> DataFrame:
        catalog_names = {
            placeholder: lake.publish(table)
            for placeholder, table in _get_warehouse_tables(view_name).items()
        }
        return lake.publish_view(
            get_qualified_table_name(view_name),
            _get_warehouse_view_sql(view_name).format_map(catalog_names),
        )

    publishable_views = [
        view_name
        for view_name in VIEWS
        if all(table in lake for table in _get_warehouse_tables(view_name).values())
    ]
    return map_concurrently(lake.spark, create_view, publishable_views)


def publish_views(lake: Lake) -> dict[str, DataFrame]:
    """Refresh the small views' backing tables from staging, then call :func:`create_catalog_views`."""
    staged = read_staged(lake)

    def refresh_backing_table(view_name: str) -> None:
        build_view, source = _STAGE_BACKED_VIEWS[view_name]
        if source in staged:
            lake.replace(_get_backing_table_name(view_name), build_view(staged[source]))

    map_concurrently(lake.spark, refresh_backing_table, _STAGE_BACKED_VIEWS)
    return create_catalog_views(lake)
