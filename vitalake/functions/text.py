"""SQL expressions for cleaning, recoding and hashing text."""

import re
from collections.abc import Iterable, Mapping

from vitalake.functions.sql import (
    Sql,
    null_unless,
    literal,
    map_lookup,
    is_in,
    fill_null,
)

# Characters treated as whitespace in addition to the space; the last is the byte-order mark.
_NON_SPACE_WHITESPACE = "\t\n\v\f\r\N{NO-BREAK SPACE}\N{ZERO WIDTH NO-BREAK SPACE}"
_WHITESPACE_PATTERN = f"[ {_NON_SPACE_WHITESPACE}]+"
_NON_ALPHANUMERIC_PATTERN = "[^A-Za-z0-9]+"
_ACCENTED_VOWELS = "áéíóúÁÉÍÓÚ"
_PLAIN_VOWELS = "aeiouAEIOU"
_HASH_SEPARATOR = "||"
NULL_MARKER = "∅"


def regex_replace(text: Sql, pattern: str, replacement: str = "") -> Sql:
    """Replace every match of a regular expression."""
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def regex_extract(text: Sql, pattern: str) -> Sql:
    """Extract the first capture group of the first regex match; null if there is no match."""
    return f"nullif(regexp_extract({text}, {literal(pattern)}, 1), '')"


def matches(text: Sql, pattern: str) -> Sql:
    """Check whether the entire string matches a regular expression; null for null input."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def remove_suffix(text: Sql, suffix: str) -> Sql:
    """Remove a literal suffix if present."""
    return f"if(endswith({text}, {literal(suffix)}), left({text}, length({text}) - {len(suffix)}), {text})"


def squeeze(text: Sql) -> Sql:
    """Collapse each run of whitespace to a single space and trim the result."""
    return f"trim({regex_replace(text, _WHITESPACE_PATTERN, ' ')})"


def is_squeezed(constant: str) -> bool:
    """Check whether :func:`squeeze` would leave a Python string unchanged."""
    return re.sub(_WHITESPACE_PATTERN, " ", constant).strip(" ") == constant


def is_blank(text: Sql) -> Sql:
    """Check whether the string is empty or contains only whitespace."""
    return matches(text, f"(?:{_WHITESPACE_PATTERN})?")


def has_irregular_whitespace(text: Sql) -> Sql:
    """Check whether the string contains any whitespace other than single spaces."""
    return (
        "("
        + " OR ".join(
            f"contains({text}, {literal(space)})"
            for space in ("  ", *_NON_SPACE_WHITESPACE)
        )
        + ")"
    )


def normalize_whitespace(column: Sql) -> Sql:
    """Collapse and trim whitespace, converting empty results to null.

    Most values only need trimming, and checking for that fast path takes a third of the time of
    running the regex.
    """
    return f"nullif(if({has_irregular_whitespace(column)}, {squeeze(column)}, trim({column})), '')"


def trim_to_null(text: Sql) -> Sql:
    """Trim only leading and trailing spaces, converting empty results to null."""
    return f"nullif(trim({text}), '')"


def nullify_sentinels(text: Sql, sentinels: Iterable[str]) -> Sql:
    """Replace a source's missing-value sentinels with null."""
    return null_unless(text, f"NOT {is_in(text, sentinels)}")


def null_unless_allowed(text: Sql, allowed: Iterable[str]) -> Sql:
    """Return the string if it is one of the allowed values, otherwise null."""
    return null_unless(text, is_in(text, allowed))


def null_unless_matches(text: Sql, pattern: str) -> Sql:
    """Return the string if it fully matches the pattern, otherwise null."""
    return null_unless(text, matches(text, pattern))


def recode(text: Sql, mapping: Mapping[str, str]) -> Sql:
    """Map variant spellings to their canonical values; unmapped values pass through."""
    return f"coalesce({map_lookup(text, mapping)}, {text})"


def fold_accents(text: Sql) -> Sql:
    """Remove acute accents from vowels; ñ and ü are preserved as distinct letters."""
    return f"translate({text}, {literal(_ACCENTED_VOWELS)}, {literal(_PLAIN_VOWELS)})"


def slug(text: Sql) -> Sql:
    """Slugify to lowercase ASCII letters and digits, with one ``_`` per inner run of other characters."""
    return f"lower(trim(BOTH '_' FROM {regex_replace(text, _NON_ALPHANUMERIC_PATTERN, '_')}))"


def slugify_constant(constant: str) -> str:
    """Slugify a Python string using the same rules as :func:`slug`."""
    return re.sub(_NON_ALPHANUMERIC_PATTERN, "_", constant).strip("_").lower()


def base_name(path: Sql) -> Sql:
    """Return the part of a path after the last slash."""
    return f"substring_index({path}, '/', -1)"


def record_hash(values: Iterable[Sql], null_as: str = NULL_MARKER) -> Sql:
    """Return the SHA-256 hex digest of the values joined by ``||``."""
    parts = ", ".join(fill_null(f"string({value})", null_as) for value in values)
    return f"sha2(concat_ws({literal(_HASH_SEPARATOR)}, {parts}), 256)"
