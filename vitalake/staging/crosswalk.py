"""The crosswalk from ICD-10 prefixes to cause groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.functions.causes import ICD_PREFIX_PATTERN, icd_prefix
from vitalake.functions.sql import Sql, null_unless, literal
from vitalake.functions.text import matches
from vitalake.operators.relational import aggregate, project, union_sources
from vitalake.operators.sizing import broadcast_if_small
from vitalake.staging.dictionaries import parse_cause_descriptions

OVERRIDE = "override"
RANGE = "range"
NAME_ONLY = "name_only"
TIERS = (OVERRIDE, RANGE, NAME_ONLY)


def _prefix_ordinal(bound: Sql) -> Sql:
    """Convert a range bound's prefix (A00 ... Z99) to an ordinal, so that ranges can span letters."""
    prefix = icd_prefix(f"trim({bound})")
    return null_unless(
        f"ascii({prefix}) * 100 + int(right({prefix}, 2))",
        matches(prefix, ICD_PREFIX_PATTERN),
    )


def _expand_prefixes(code_range: Sql) -> Sql:
    """Expand a code or range into an array of prefixes, or null if it is malformed or reversed."""
    low = _prefix_ordinal(f"substring_index({code_range}, '-', 1)")
    high = _prefix_ordinal(f"substr({code_range}, instr({code_range}, '-') + 1)")
    ordinal_to_prefix = (
        "place -> concat(char(place DIV 100), lpad(string(place % 100), 2, '0'))"
    )
    return null_unless(
        f"transform(sequence({low}, {high}), {ordinal_to_prefix})", f"{low} <= {high}"
    )


def _explode_candidates(groups: DataFrame, tier: str, prefixes: Sql) -> DataFrame:
    has_codes = literal(tier != NAME_ONLY)
    code_fields = (
        f"{null_unless(column, has_codes)} AS {column}"
        for column in ("gbd_code", "gbd_cause_id")
    )
    candidate = f"struct({literal(tier)} AS tier, gbd_nombre, {', '.join(code_fields)})"
    return project(groups, prefix=f"explode({prefixes})", claim=candidate)


def _unique_candidate(tier: str) -> Sql:
    tier_filter = f"FILTER (WHERE claim.tier = {literal(tier)})"
    return null_unless(
        f"min(claim) {tier_filter}",
        f"min(claim) {tier_filter} = max(claim) {tier_filter}",
    )


def build_range_crosswalk(cause_groups: DataFrame) -> DataFrame:
    """Map each three-character prefix to its cause group, returning at most 2,600 rows.

    Each prefix is resolved by the first tier with exactly one candidate group. Prefixes that remain
    ambiguous are dropped, because assigning them to an arbitrary group would bias comparisons.
    """
    ranges = project(cause_groups, "*", item="explode(split(icd_ranges, ','))")
    candidates = union_sources(
        [
            _explode_candidates(cause_groups, OVERRIDE, "override_codes"),
            _explode_candidates(ranges, RANGE, _expand_prefixes("item")),
            _explode_candidates(cause_groups, NAME_ONLY, "name_only_codes"),
        ]
    ).filter(matches("prefix", ICD_PREFIX_PATTERN))
    resolved = aggregate(
        candidates,
        "prefix",
        winner=f"coalesce({', '.join(map(_unique_candidate, TIERS))})",
    )
    return resolved.filter("winner IS NOT NULL").selectExpr("prefix", "winner.*")


def map_causes(
    deaths: DataFrame, dictionary_lines: DataFrame, cause_groups: DataFrame
) -> DataFrame:
    """Add the description, cause group and crosswalk ``tier`` of each ``cie10_code``.

    The crosswalk is always broadcast, since the prefix format limits it to 2,600 rows.
    """
    with_descriptions = deaths.join(
        broadcast_if_small(parse_cause_descriptions(dictionary_lines)),
        "cie10_code",
        "left",
    )
    join_condition = F.expr(f"prefix = {icd_prefix('cie10_code')}")
    return with_descriptions.join(
        F.broadcast(build_range_crosswalk(cause_groups)), join_condition, "left"
    )
