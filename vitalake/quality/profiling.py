"""Column profiling for the raw registry, to track changes from year to year."""

from pyspark.sql import DataFrame

from vitalake.functions.sql import is_in
from vitalake.functions.text import squeeze
from vitalake.operators.relational import aggregate, with_columns
from vitalake.sources.raw import REGISTRY_COLUMNS
from vitalake.staging.codebook import UNKNOWN_MARKERS


def profile_registry_columns(deaths: DataFrame) -> DataFrame:
    """Compute null, blank, unknown and distinct counts and maximum length per file year and column.

    Rows are grouped by value first, so cleaning runs once per distinct value rather than once per
    row. This also gives an exact distinct count at no extra cost.
    """
    unpivoted_df = deaths.unpivot(
        "anio", list(REGISTRY_COLUMNS), "column_name", "value"
    )
    value_counts = aggregate(
        unpivoted_df, "anio", "column_name", "value", copies="count(*)"
    )
    return aggregate(
        with_columns(value_counts, cleaned=squeeze("value")),
        "anio",
        "column_name",
        row_count="sum(copies)",
        null_count="sum(if(value IS NULL, copies, 0))",
        blank_count="sum(if(cleaned = '', copies, 0))",
        unknown_count=f"sum(if({is_in('cleaned', UNKNOWN_MARKERS)}, copies, 0))",
        max_length="max(length(value))",
        distinct_values="count(value)",
    )
