"""Remove boilerplate lines repeated across a site's pages, using only built-in Spark functions."""

from functools import partial

from pyspark.sql import DataFrame

from vitalake.functions.sql import Sql, identifier, let
from vitalake.llm.frames import pack_payload, join_broadcast_or_salted, unpack_payload
from vitalake.operators.relational import aggregate, with_columns, project
from vitalake.operators.sizing import materialize, materialize_with_cleanup

_LINES = r"split(text, '\n')"
_TRIMMED_LINE = r"btrim(line, ' \t\r\u000B\u000C')"
_LINE_HASH = f"if({_TRIMMED_LINE} = '', NULL, xxhash64({_TRIMMED_LINE}))"


def remove_boilerplate(
    pages: DataFrame, host: str = "host", *, max_ratio: float = 0.01, min_pages: int = 3
) -> DataFrame:
    """Remove from ``text`` every line that appears on more than ``max_ratio`` of its host's pages.

    A line must also appear on at least ``min_pages`` pages, so small sites do not lose all their
    text. Lines are trimmed for comparison, and blank lines are always kept. A line removed on one
    host is kept on hosts where it is rare. Returns all rows with ``n_lines`` and ``n_removed_lines``.

    Rows with a null host are treated as one site. A null text stays null and has no lines, but
    counts as a page, as does each duplicate row. A page with only boilerplate becomes empty. A line
    at exactly ``max_ratio`` is kept, and empty input produces empty output.

    Lines are counted by hash with partial aggregation. Regardless of site size, the number of
    boilerplate lines is at most ``1 / max_ratio`` times the average lines per page. Each site's list
    therefore fits in one small row, and texts are shuffled only if there are too many sites to broadcast.
    """
    if max_ratio <= 0:
        raise ValueError("max_ratio must be above 0")
    packed = pack_payload(
        pages, site=f"xxhash64({identifier(host)})", text="string(text)"
    )
    site_boilerplate = materialize_with_cleanup(
        pages.sparkSession,
        lambda: _find_boilerplate_hashes(packed, max_ratio, min_pages),
    )
    joined = join_broadcast_or_salted(
        packed.drop("text"),
        site_boilerplate,
        "site",
        rows_per_key="pages",
        spread="string(payload)",
    )
    with_lines = with_columns(
        with_columns(joined, text="string(payload.text)"), lines=_LINES
    )
    retained_lines_expr = f"filter(lines, line -> NOT {let('hash', _LINE_HASH, partial(_sorted_array_contains, 'boilerplate'))})"
    return unpack_payload(
        # The explode blocks predicate pushdown, which would evaluate the search a second time.
        with_columns(with_lines, staying=f"explode(array({retained_lines_expr}))"),
        text=r"array_join(staying, '\n')",
        n_lines="bigint(coalesce(array_size(lines), 0))",
        n_removed_lines="bigint(coalesce(array_size(lines) - array_size(staying), 0))",
    )


def _find_boilerplate_hashes(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return one row per site with its page count (``pages``) and sorted ``boilerplate`` line hashes."""
    page_lines = project(
        pages,
        "site",
        line=f"explode(array_distinct(transform({_LINES}, line -> {_LINE_HASH})))",
    )
    line_counts = aggregate(
        page_lines.filter("line IS NOT NULL"), "site", "line", containing="count(*)"
    )
    sites = materialize(aggregate(pages, "site", pages="count(*)"))
    candidates = line_counts.filter(f"containing >= {min_pages}")
    with_totals = join_broadcast_or_salted(
        candidates, sites, "site", rows_per_key="pages", spread="line"
    )
    frequent = with_totals.filter(f"containing / pages > {max_ratio}").select(
        "site", "pages", "line"
    )
    with_all_sites = frequent.unionByName(sites, allowMissingColumns=True)
    return aggregate(
        with_all_sites, "site", "pages", boilerplate="sort_array(collect_list(line))"
    )


def _sorted_array_contains(values: Sql, value: Sql) -> Sql:
    """Build a binary search expression; ``array_contains`` would be quadratic on long boilerplate pages."""
    bits = f"sequence(int(log2(size({values}) + 1)), 0)"
    probe_index = "at + shiftleft(1, bit)"
    match_index = f"aggregate({bits}, 0, (at, bit) -> if(get({values}, {probe_index}) <= {value}, {probe_index}, at))"
    return f"coalesce(get({values}, {match_index}) = {value}, false)"
