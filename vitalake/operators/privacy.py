"""Disclosure control for published counts."""

from pyspark.sql import DataFrame

from vitalake.functions.sql import null_unless
from vitalake.operators.relational import with_columns

SMALL_CELL_THRESHOLD = 5


def flag_small_cells(
    df: DataFrame,
    count_column: str,
    *,
    blank: bool = False,
    threshold: int = SMALL_CELL_THRESHOLD,
) -> DataFrame:
    """Set ``sensitive_cell_flag`` on counts small enough to risk re-identification; null them if ``blank`` is set."""
    is_sensitive = f"coalesce({count_column} < {threshold}, false)"
    published_count = (
        null_unless(count_column, f"NOT {is_sensitive}") if blank else count_column
    )
    return with_columns(
        df, **{count_column: published_count}, sensitive_cell_flag=is_sensitive
    )
