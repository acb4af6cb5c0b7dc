"""Schemas and key columns of the 14 warehouse tables."""

from vitalake.operators.schema import Schema

# The first column of each dimension is its surrogate key.
DIMENSIONS = {
    "dim_cause": Schema(
        id_causa="int",
        cie10_code="string",
        cie10_nombre="string",
        gbd_code="string",
        gbd_nombre="string",
    ),
    "dim_geography": Schema(
        id_geografia="int",
        pais_iso3="string",
        pais_nombre="string",
        dep_ocurrencia="string",
        mun_ocurrencia="string",
    ),
    "dim_time": Schema(
        id_tiempo="int",
        mes_ocurrencia="string",
        mes_ocurrencia_num="int",
        anio_ocurrencia="int",
        es_pre_covid="boolean",
    ),
    "dim_registry_profile": Schema(
        id_ine_perfil="int",
        estado_civil="string",
        escolaridad="string",
        asistencia_medica="string",
        tipo_ocurrencia="string",
    ),
    "dim_estimate_profile": Schema(
        id_ihme_perfil="int", metrica="string", medida="string"
    ),
    "dim_age": Schema(
        id_etario="int",
        grupo_edad_codigo="string",
        grupo_edad="string",
        categoria_etaria="string",
        edad_minima="int",
        edad_maxima="int",
    ),
    "dim_sex": Schema(id_genero="int", sexo_codigo="string", sexo_nombre="string"),
    "dim_source": Schema(
        id_source="int",
        source="string",
        ingestion_ts="timestamp_ntz",
        record_hash="string",
    ),
}
DIMENSION_BY_ID_COLUMN = {schema.names[0]: name for name, schema in DIMENSIONS.items()}


def _build_id_fields(*names: str) -> dict[str, str]:
    return {f"id_{name}": "int" for name in names}


FACTS = {
    "fact_registry": Schema(
        defuncion="bigint",
        **_build_id_fields(
            "geografia", "tiempo", "source", "causa", "etario", "genero", "ine_perfil"
        ),
    ),
    "fact_crosstab": Schema(
        **_build_id_fields(
            "etario", "causa", "genero", "source", "tiempo", "geografia"
        ),
        defunciones="bigint",
    ),
    "fact_estimates": Schema(
        valor="double",
        limite_inferior="double",
        limite_superior="double",
        **_build_id_fields(
            "geografia", "genero", "causa", "tiempo", "source", "ihme_perfil"
        ),
    ),
    "fact_annual": Schema(
        defunciones="bigint",
        tasa_por_100k="double",
        **_build_id_fields("geografia", "source", "tiempo"),
    ),
    "fact_indicators": Schema(
        deaths="double",
        pct_of_deaths="double",
        std_rate="double",
        crude_rate="double",
        **_build_id_fields("source", "geografia", "causa", "tiempo", "genero"),
    ),
    "fact_population": Schema(
        population="double",
        **_build_id_fields("source", "tiempo", "geografia", "genero", "etario"),
    ),
}
TABLES = DIMENSIONS | FACTS


def get_key_columns(table_name: str) -> tuple[str, ...]:
    """Return a dimension's surrogate key column, or all foreign key columns of a fact table."""
    return tuple(
        column
        for column in TABLES[table_name].names
        if column in DIMENSION_BY_ID_COLUMN
    )


def get_primary_measure(fact_name: str) -> str:
    """Return a fact table's first measure column, whose sum is used as a control total."""
    return next(
        column
        for column in FACTS[fact_name].names
        if column not in DIMENSION_BY_ID_COLUMN
    )


def get_qualified_table_name(table_name: str) -> str:
    """Return the qualified name of a warehouse table in the lake."""
    return f"warehouse.{table_name}"
