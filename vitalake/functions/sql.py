"""Helpers for building SQL strings: quoting, membership tests and constant lookups."""

import zlib
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from itertools import count

type Sql = str
type Constant = str | int | float | bool | datetime | None

# "$" is escaped because Spark expands ${...} in SQL text before parsing it.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024", "\n": "\\n"})
_ENTRIES_PER_BUCKET = 12
_PRIVATE_USE_START = 0xE000


def literal(value: Constant) -> Sql:
    """Render a Python constant as a SQL literal. Strings are escaped, so they may come from data."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, float):
        return f"double('{value!r}')"
    return str(value)


def literals(values: Iterable[Constant]) -> Sql:
    """Render values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def identifier(name: str) -> Sql:
    """Quote a column name with backticks so that it may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def is_in(value: Sql, allowed: Iterable[Constant]) -> Sql:
    """Check whether ``value`` is in ``allowed``; null for null input."""
    return f"({value} IN ({literals(allowed)}))"


def null_unless(value: Sql, condition: Sql) -> Sql:
    """Return ``value`` if ``condition`` is true, otherwise null."""
    return f"if({condition}, {value}, NULL)"


def fill_null(value: Sql, default: Constant) -> Sql:
    """Return ``value``, or the constant ``default`` if it is null."""
    return f"coalesce({value}, {literal(default)})"


def let(name: str, value: Sql, body: Callable[[Sql], Sql]) -> Sql:
    """Evaluate an expensive ``value`` once and bind it to ``name`` for reuse in ``body``."""
    return f"transform(array({value}), {name} -> {body(name)})[0]"


def map_lookup(key: Sql, mapping: Mapping[Constant, Constant]) -> Sql:
    """Look up ``key`` in a small constant mapping; null if the key is missing."""
    pairs = literals(item for pair in mapping.items() for item in pair)
    return f"map({pairs})[{key}]"


def bucketed_map_lookup(
    key: Sql, mapping: Mapping[str, str], value_type: str = "string"
) -> Sql:
    """Like :func:`map_lookup`, for thousands of string entries. Values are cast once, to ``value_type``.

    Spark map lookups are linear scans, so entries are bucketed into small maps by the CRC32
    of their key. Each map is encoded as a single string literal to keep the query plan small.
    """
    used_chars = set("".join(mapping) + "".join(mapping.values()))
    unused_chars = (
        char for char in map(chr, count(_PRIVATE_USE_START)) if char not in used_chars
    )
    entry_sep = next(unused_chars)
    key_value_sep = next(unused_chars)

    buckets = [[] for _ in range(len(mapping) // _ENTRIES_PER_BUCKET + 1)]
    for entry_key, value in mapping.items():
        buckets[zlib.crc32(entry_key.encode()) % len(buckets)].append(
            entry_key + key_value_sep + value
        )
    maps = [
        f"str_to_map({literals([entry_sep.join(bucket), entry_sep, key_value_sep])})"
        for bucket in buckets
    ]
    if len(maps) == 1:
        return f"CAST({maps[0]} AS map<string, {value_type}>)[{key}]"
    typed_maps = f"CAST(array({', '.join(maps)}) AS array<map<string, {value_type}>>)"
    return f"{typed_maps}[int(crc32(coalesce({key}, '')) % {len(maps)})][{key}]"
