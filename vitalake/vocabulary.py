"""Shared reference data that every source is conformed to. Labels are in Spanish, as published."""

from typing import NamedTuple

# Placeholders for values missing from a source.
UNKNOWN_ID = -1
UNKNOWN = "Desconocido"
NOT_APPLICABLE = "No aplica"
NO_CODE = "N/A"
NO_MONTH = 0


class Country(NamedTuple):
    code: str
    name: str


HOME_COUNTRY = Country("GTM", "Guatemala")
CROSSTAB_COUNTRY = Country("PAN", "Panamá")
REGION_COUNTRIES = ("GTM", "SLV", "HND", "NIC", "CRI", "PAN", "BLZ")


class YearRange(NamedTuple):
    """An inclusive range of years, open-ended when ``last`` is None."""

    first: int
    last: int | None = None


PLAUSIBLE_YEARS = YearRange(1900, 2030)
PRE_COVID = YearRange(2015, 2019)
POST_COVID = YearRange(2020, 2024)
STUDY_WINDOW = YearRange(PRE_COVID.first, POST_COVID.last)

MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)

MALE = "Hombre"
FEMALE = "Mujer"
BOTH_SEXES = "Ambos"
SEX_IDS = {UNKNOWN: 0, MALE: 1, FEMALE: 2, BOTH_SEXES: 3}


class Publisher(NamedTuple):
    id: int
    name: str


# Publishers of the five data sources.
REGISTRY = Publisher(1, "INE Guatemala")
ESTIMATES = Publisher(2, "IHME GBD 2023")
MINISTRY = Publisher(3, "MSPAS Guatemala")
CROSSTABS = Publisher(4, "INEC Panamá")
PORTAL = Publisher(5, "WHO Mortality")
PUBLISHERS = (REGISTRY, ESTIMATES, MINISTRY, CROSSTABS, PORTAL)

# The WHO portal's broad cause groups. These use custom codes because the portal's indicator
# codes resemble cause-group codes but have different meanings.
BROAD_CAUSES = {
    "WHO_I": "Communicable, maternal, perinatal and nutritional conditions",
    "WHO_II": "Noncommunicable diseases",
    "WHO_III": "Injuries",
    "WHO_IV": "Ill-defined diseases",
}


class AgeBand(NamedTuple):
    """An age band with inclusive bounds; -1 means unbounded or unknown."""

    id: int
    code: str
    label: str
    life_stage: str
    lowest: int
    highest: int


# Life stages keyed by minimum age.
_LIFE_STAGES = {0: "Niñez", 15: "Juventud", 30: "Adultez", 65: "Vejez"}


def _build_five_year_band(min_age: int) -> AgeBand:
    max_age = min_age + 4
    life_stage = _LIFE_STAGES[
        max(start_age for start_age in _LIFE_STAGES if start_age <= min_age)
    ]
    code = f"{min_age:02}-{max_age:02}"
    label = f"{min_age} a {max_age}"
    return AgeBand(min_age // 5 + 2, code, label, life_stage, min_age, max_age)


INFANTS = AgeBand(1, "LT1", "Menores de 1", "Niñez", 0, 0)
ONE_TO_FOUR = AgeBand(2, "01-04", "1 a 4", "Niñez", 1, 4)
FIVE_YEAR_BANDS = tuple(_build_five_year_band(min_age) for min_age in range(5, 85, 5))
OLDEST_AGE_BAND = AgeBand(19, "85+", "85 y más", "Vejez", 85, -1)
UNKNOWN_AGE = AgeBand(98, "UNK", "No especificada", "No especificado", -1, -1)
ALL_AGES = AgeBand(99, "ALL", "Todas las edades", "Total", 0, -1)
AGE_BANDS = (
    INFANTS,
    ONE_TO_FOUR,
    *FIVE_YEAR_BANDS,
    OLDEST_AGE_BAND,
    UNKNOWN_AGE,
    ALL_AGES,
)
