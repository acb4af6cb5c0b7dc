"""SQL expressions that normalize sex and age to the shared vocabulary."""

from collections.abc import Mapping

from vitalake.functions.numbers import parse_bounded_int
from vitalake.functions.sql import Sql, literal, map_lookup, is_in, fill_null
from vitalake.vocabulary import (
    AGE_BANDS,
    ALL_AGES,
    BOTH_SEXES,
    FEMALE,
    INFANTS,
    MALE,
    OLDEST_AGE_BAND,
    SEX_IDS,
    UNKNOWN,
    UNKNOWN_AGE,
)

# Mappings from each source's staged sex labels to the canonical names.
REGISTRY_SEXES = {"Hombre": MALE, "Mujer": FEMALE}
CROSSTAB_SEXES = {"Hombres": MALE, "Mujeres": FEMALE}
ESTIMATE_SEXES = {"Hombre": MALE, "Mujer": FEMALE, "Ambos": BOTH_SEXES}
PORTAL_SEXES = {"male": MALE, "female": FEMALE, "all": BOTH_SEXES}

_SEX_FLAGS = {"es_masculino": MALE, "es_femenino": FEMALE, "es_total": BOTH_SEXES}
MAX_AGE = 120


def sex_name(sex: Sql, sex_mapping: Mapping[str, str]) -> Sql:
    """Map a source's sex label to its canonical name, defaulting to ``UNKNOWN``."""
    return fill_null(map_lookup(sex, sex_mapping), UNKNOWN)


def sex_id(sex: Sql, sex_mapping: Mapping[str, str]) -> Sql:
    """Return the sex dimension ID that corresponds to :func:`sex_name`."""
    id_by_label = {label: SEX_IDS[name] for label, name in sex_mapping.items()}
    return fill_null(map_lookup(sex, id_by_label), SEX_IDS[UNKNOWN])


def sex_flags(sex: Sql, sex_mapping: Mapping[str, str]) -> dict[str, Sql]:
    """One-hot encode sex as four flags keyed by column name, ignoring case and surrounding spaces."""
    normalized = f"lower(trim({sex}))"
    label_by_name = {name: label.lower() for label, name in sex_mapping.items()}
    flags = {
        flag: (
            f"{normalized} <=> {literal(label_by_name[name])}"
            if name in label_by_name
            else "false"
        )
        for flag, name in _SEX_FLAGS.items()
    }
    return flags | {
        "es_desconocido": f"NOT {fill_null(is_in(normalized, label_by_name.values()), False)}"
    }


def is_infant(unit: Sql) -> Sql:
    """Check whether the age unit is months, which is used under one year; null if the unit is null."""
    return f"contains({unit}, 'mes')"


def age_in_years(reported_age: Sql, unit: Sql) -> Sql:
    """Convert a reported age and its unit to completed years; null if invalid or out of range."""
    return f"if({is_infant(unit)}, 0, {parse_bounded_int(reported_age, 0, MAX_AGE)})"


def age_band(age: Sql) -> Sql:
    """Map an age in years to its age band ID."""
    return (
        f"CASE WHEN {age} = 0 THEN {INFANTS.id} "
        f"WHEN {age} > 0 THEN least(int({age} DIV 5) + 2, {OLDEST_AGE_BAND.id}) "
        f"ELSE {UNKNOWN_AGE.id} END"
    )


def band_label(band_id: Sql) -> Sql:
    """Look up the label of an age band."""
    return map_lookup(band_id, {band.id: band.label for band in AGE_BANDS})


def life_stage(band_id: Sql) -> Sql:
    """Look up the life stage of an age band."""
    return map_lookup(band_id, {band.id: band.life_stage for band in AGE_BANDS})


def is_additive(sex: Sql, band_id: Sql, sex_mapping: Mapping[str, str]) -> Sql:
    """Check whether a row is a summable detail row rather than a total across sexes or ages."""
    single_sex_labels = [
        label for label, name in sex_mapping.items() if name != BOTH_SEXES
    ]
    return f"({is_in(sex, single_sex_labels)} AND {band_id} <> {ALL_AGES.id})"
