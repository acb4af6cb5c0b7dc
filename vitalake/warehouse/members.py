"""SQL expressions that map staged rows to dimension members, by dimension and source.

Dimension builds and fact key lookups share these expressions, so their join keys cannot
differ in spelling or placeholder values.
"""

from vitalake.functions.causes import broad_cause_code
from vitalake.functions.sql import Sql, literal, map_lookup, fill_null
from vitalake.functions.text import recode, remove_suffix
from vitalake.vocabulary import (
    BROAD_CAUSES,
    HOME_COUNTRY,
    NO_MONTH,
    NOT_APPLICABLE,
    UNKNOWN,
)

type Member = dict[str, Sql]

_NULL_STRING = "string(NULL)"
_GROUP_CODE = "nullif(gbd_code, 'null')"
_BROAD_CAUSE = broad_cause_code("icd10_group")
# Spelling variants that the registry used only in some years.
_GENDER_SUFFIX = "(a)"
_SCHOOLING_VARIANTS = {"Básico": "Básica", "Ninguno": "Ninguna"}


def _build_cause_member(
    group_code: Sql, group_name: Sql, code: Sql = _NULL_STRING, name: Sql = _NULL_STRING
) -> Member:
    """Build the expressions for a cause member, keyed by the most granular code its source provides."""
    return {
        "cause_key": f"coalesce({code}, {group_code})",
        "cie10_code": code,
        "cie10_nombre": name,
        "gbd_code": group_code,
        "gbd_nombre": group_name,
    }


def _build_place_member(
    country_code: Sql,
    name: Sql,
    department: Sql = _NULL_STRING,
    municipality: Sql = _NULL_STRING,
) -> Member:
    return {
        "pais_iso3": country_code,
        "pais_nombre": name,
        "dep_ocurrencia": fill_null(department, NOT_APPLICABLE),
        "mun_ocurrencia": fill_null(municipality, NOT_APPLICABLE),
    }


def _build_time_member(year: Sql, month: Sql = "NULL") -> Member:
    return {"anio_ocurrencia": year, "mes_ocurrencia_num": fill_null(month, NO_MONTH)}


CAUSES = {
    "registry": _build_cause_member(
        _GROUP_CODE, "gbd_nombre", "cie10_code", "cie10_nombre"
    ),
    "crosstab": _build_cause_member(
        f"coalesce({_GROUP_CODE}, causa_codigo)",
        f"if({_GROUP_CODE} IS NULL, causa, gbd_nombre)",
        "cie10_code",
        "cie10_nombre",
    ),
    "estimates": _build_cause_member(_GROUP_CODE, "gbd_nombre"),
    "indicators": _build_cause_member(
        _BROAD_CAUSE, map_lookup(_BROAD_CAUSE, BROAD_CAUSES)
    ),
}
PLACES = {
    "registry": _build_place_member(
        "pais_iso3", literal(HOME_COUNTRY.name), "dep_ocurrencia", "mun_ocurrencia"
    ),
    "crosstab": _build_place_member("pais_iso3", "pais"),
    "estimates": _build_place_member("pais_iso3", "pais"),
    "indicators": _build_place_member("country_code", "country_name"),
    "population": _build_place_member("country_code", "country_name"),
    "annual": _build_place_member("pais_iso3", literal(HOME_COUNTRY.name)),
}
TIMES = {
    "registry": _build_time_member("anio_ocurrencia", "mes_ocurrencia_num"),
    "crosstab": _build_time_member("anio"),
    "estimates": _build_time_member("anio"),
    "indicators": _build_time_member("data_year"),
    "population": _build_time_member("data_year"),
    "annual": _build_time_member("anio"),
}
REGISTRY_PROFILES = {
    "registry": {
        "estado_civil": fill_null(
            f"trim({remove_suffix('estado_civil', _GENDER_SUFFIX)})", UNKNOWN
        ),
        "escolaridad": fill_null(recode("escolaridad", _SCHOOLING_VARIANTS), UNKNOWN),
        "asistencia_medica": fill_null("asistencia_medica", UNKNOWN),
        "tipo_ocurrencia": fill_null("tipo_ocurrencia", UNKNOWN),
    }
}
ESTIMATE_PROFILES = {"estimates": {"medida": "medida", "metrica": "metrica"}}
