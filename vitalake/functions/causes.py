"""SQL expressions for ICD-10 codes and higher-level cause-of-death classifications."""

from vitalake.functions.sql import Sql, literal, map_lookup, fill_null
from vitalake.functions.text import null_unless_matches, slugify_constant
from vitalake.vocabulary import BROAD_CAUSES

ICD_PREFIX_PATTERN = "[A-Z][0-9]{2}"
ICD_CODE_PATTERN = ICD_PREFIX_PATTERN + "[0-9A-Z]?"

COVID_PREFIX, COVID_CHAPTER = "U07", "COVID-19"
ILL_DEFINED_LETTER = "R"
OTHER_CHAPTER = "Otras"
# Maps each chapter to the first letters of its ICD-10 codes.
CHAPTER_LETTERS = {
    "Infecciosas": "AB",
    "Neoplasias": "CD",
    "Endocrinas/Metabolicas": "E",
    "Circulatorias": "I",
    "Respiratorias": "J",
    "Digestivas": "K",
    "Causas externas": "VWXY",
}
CHAPTERS = (COVID_CHAPTER, *CHAPTER_LETTERS, OTHER_CHAPTER)


def parse_icd_code(text: Sql) -> Sql:
    """Parse a single undotted ICD-10 code to uppercase; null for ranges, dotted codes and free text."""
    return null_unless_matches(f"upper(trim({text}))", ICD_CODE_PATTERN)


def icd_prefix(code: Sql) -> Sql:
    """Return the three-character category of an ICD-10 code."""
    return f"left({code}, 3)"


def is_ill_defined(code: Sql) -> Sql:
    """Check whether a code describes symptoms rather than a cause of death."""
    return f"startswith({code}, {literal(ILL_DEFINED_LETTER)})"


def cause_chapter(code: Sql) -> Sql:
    """Map a code to one of the nine chapters used by the models; never null."""
    chapter_by_letter = {
        letter: name for name, letters in CHAPTER_LETTERS.items() for letter in letters
    }
    chapter = fill_null(
        map_lookup(f"left({code}, 1)", chapter_by_letter), OTHER_CHAPTER
    )
    return f"if(startswith({code}, {literal(COVID_PREFIX)}), {literal(COVID_CHAPTER)}, {chapter})"


def broad_cause_code(name_slug: Sql) -> Sql:
    """Look up the portal's broad cause code by name slug; null for totals and unrecognized names."""
    return map_lookup(
        name_slug, {slugify_constant(name): code for code, name in BROAD_CAUSES.items()}
    )
