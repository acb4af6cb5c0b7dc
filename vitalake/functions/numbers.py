"""SQL expressions for strict numeric parsing, range checks and rounding."""

import sys

from vitalake.functions.sql import Sql, null_unless, literal, is_in
from vitalake.functions.text import matches

# Stricter than Spark's casts, which accept tabs, "NaN", "Infinity", hex and suffixes such as "1d".
INTEGER_PATTERN = " *+[+-]?[0-9]++ *"
NUMBER_PATTERN = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *"

_RELATIVE_NOISE, _MOST_NOISE = 1e-12, 1e-9
_MAX_LOOKUP_INTEGERS = 256


def whole_number(text: Sql, data_type: str = "int") -> Sql:
    """Parse an optionally signed integer; null for ``2019.0``, non-numeric text and overflow."""
    return null_unless(
        f"try_cast({text} AS {data_type})", matches(text, INTEGER_PATTERN)
    )


def parse_bounded_int(text: Sql, lowest: int, highest: int) -> Sql:
    """Parse an integer within inclusive bounds; null if invalid or out of range.

    Non-integer text is rejected before the cast, which would throw and catch an exception per value.
    For small ranges, canonical integer strings take a set-lookup fast path that skips the regex.
    """
    parsed = null_if_out_of_range(whole_number(text), lowest, highest)
    if not 0 <= highest - lowest < _MAX_LOOKUP_INTEGERS:
        return parsed
    return f"if({is_in(text, map(str, range(lowest, highest + 1)))}, int({text}), {parsed})"


def number(text: Sql) -> Sql:
    """Parse decimal or scientific notation as a finite double; null otherwise."""
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
    return null_unless(
        f"nanvl(double({text}) % double('Infinity'), NULL)",
        matches(text, NUMBER_PATTERN),
    )


def between(value: Sql, lowest: float, highest: float | None = None) -> Sql:
    """Check whether a value is within inclusive bounds; false for NaN and infinity."""
    highest = sys.float_info.max if highest is None else highest
    return f"({value} >= {literal(lowest)} AND {value} <= {literal(highest)})"


def null_if_out_of_range(
    value: Sql, lowest: float = 0, highest: float | None = None
) -> Sql:
    """Return the value if it is finite and within inclusive bounds, otherwise null."""
    return null_unless(value, between(value, lowest, highest))


def truncate_to_bigint(total: Sql) -> Sql:
    """Truncate a sum toward zero to a bigint; null on overflow.

    A floating-point sum such as 0.1 + 0.2 + 0.7 may fall just below 1, depending on summation order.
    Its magnitude is first increased in the 13th digit so the result is independent of partitioning.
    """
    epsilon = (
        f"least(abs({total}) * {literal(_RELATIVE_NOISE)}, {literal(_MOST_NOISE)})"
    )
    return f"try_cast({total} + signum({total}) * {epsilon} AS bigint)"


def round_half_even(value: Sql, decimals: int = 0) -> Sql:
    """Round half to even, first rounding to six decimals so floating-point error cannot affect ties."""
    return f"bround(round({value}, 6), {decimals})"


def percent(part: Sql, whole: Sql) -> Sql:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is 0."""
    return f"try_divide(100D * ({part}), {whole})"


def rescale_rate(rate: Sql, per: int, target_per: int = 100_000) -> Sql:
    """Convert a rate per ``per`` people to a rate per ``target_per`` people."""
    return f"({rate} * {literal(target_per / per)})"
