"""Top-k ranking with deterministic tie-breaking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.operators.relational import with_columns


def top_k(totals: DataFrame, item: str, measure: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``measure``, ranked in ``posicion``; break ties by ``item`` ascending."""
    top_df = totals.orderBy(F.desc(measure), item).limit(k)
    return with_columns(
        top_df, posicion=f"row_number() OVER (ORDER BY {measure} DESC, {item})"
    )


def top_k_per_group(
    totals: DataFrame, group: str, item: str, measure: str, k: int
) -> DataFrame:
    """Return the :func:`top_k` rows of each group. Each task shuffles at most ``k`` rows per group."""
    rank = f"row_number() OVER (PARTITION BY {group} ORDER BY {measure} DESC, {item})"
    return with_columns(totals, posicion=rank).filter(f"posicion <= {k}")
