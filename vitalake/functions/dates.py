"""SQL expressions for months, dates and periods."""

from vitalake.functions.sql import (
    Sql,
    null_unless,
    let,
    literal,
    literals,
    bucketed_map_lookup,
)
from vitalake.functions.text import regex_extract, matches
from vitalake.vocabulary import MONTH_NAMES, NOT_APPLICABLE, PRE_COVID

_MONTH_ALIASES = {
    alias: str(month)
    for month, name in enumerate(MONTH_NAMES, 1)
    for alias in (name.lower(), str(month), f"{month:02}")
}
# Example: "3/9/2025 4:05:06 PM".
_EXPORT_TIMESTAMP_PATTERN = "[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} (?:0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]"


def month_number(text: Sql) -> Sql:
    """Parse a case-insensitive Spanish month name or a numeric string to an integer from 1 to 12."""
    return f"int({bucketed_map_lookup(f'lower({text})', _MONTH_ALIASES)})"


def month_name(month: Sql) -> Sql:
    """Return the name of month 1 to 12, or ``NOT_APPLICABLE`` for month 0 (the whole year)."""
    return f"get(array({literals([NOT_APPLICABLE, *MONTH_NAMES])}), {month})"


def month_start(year: Sql, month: Sql) -> Sql:
    """Return the first day of the month, or null if the year or month is unknown."""
    return null_unless(
        f"make_date({year}, {month}, 1)", f"{year} > 0 AND {month} BETWEEN 1 AND 12"
    )


def year_start(year: Sql) -> Sql:
    """Return 1 January of the year, or null if the year is unknown."""
    return null_unless(f"make_date({year}, 1, 1)", f"{year} > 0")


def date_from_parts(year: Sql, month: Sql, day: Sql) -> Sql:
    """Build a date from its parts; null for invalid dates such as 31 February."""
    is_valid = f"{day} >= 1 AND {day} <= day(last_day({month_start(year, month)}))"
    return null_unless(f"make_date({year}, {month}, {day})", is_valid)


def is_pre_covid(year: Sql) -> Sql:
    """Check whether a year is known and precedes the pandemic; never null."""
    return f"coalesce({year} > 0 AND {year} <= {PRE_COVID.last}, false)"


def period_label(pre_covid: Sql) -> Sql:
    """Return the period's display label for dashboards."""
    return f"if({pre_covid}, 'Pre-COVID', 'COVID/Post')"


def year_from_file_name(path: Sql, suffix: str) -> Sql:
    """Extract the four-digit year that precedes ``suffix`` in a file name."""
    return f"int({regex_extract(path, rf'([0-9]{{4}})\Q{suffix}\E\z')})"


def parse_export_timestamp(text: Sql) -> Sql:
    """Parse a month/day/year date with a 12-hour time as ``TIMESTAMP_NTZ``; null if invalid."""

    def build_timestamp(parts: Sql) -> Sql:
        month, day, year, hour, minute, second = (
            f"int({parts}[{i}])" for i in range(6)
        )
        hour = f"{hour} % 12 + if(upper({parts}[6]) = 'PM', 12, 0)"
        return f"try_make_timestamp_ntz({year}, {month}, {day}, {hour}, {minute}, {second})"

    # Split on a single literal character; a character class would compile a regex for every row.
    parts = f"split(replace(replace({text}, '/', ' '), ':', ' '), ' ')"
    return null_unless(
        let("parts", parts, build_timestamp), matches(text, _EXPORT_TIMESTAMP_PATTERN)
    )
